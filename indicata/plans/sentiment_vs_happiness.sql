WITH d AS ({{daily_country_sentiment}}),
s AS (SELECT country_or_region, arg_min(score, overall_rank) AS score FROM survey_2019 GROUP BY country_or_region)
SELECT d.country, count(*) AS days, avg(d.average) AS mean_average, sum(d.n_posts) AS posts,
       s.score AS score_2019
FROM d LEFT JOIN s ON s.country_or_region = d.country
GROUP BY d.country, s.score
