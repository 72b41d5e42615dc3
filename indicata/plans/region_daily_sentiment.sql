WITH d AS ({{daily_country_sentiment}})
SELECT s.region, d.day, count(*) AS countries, avg(d.average) AS mean_average,
       CAST(sum(d.n_posts) AS BIGINT) AS posts
FROM d JOIN survey_2015 s ON s.country = d.country
GROUP BY s.region, d.day
