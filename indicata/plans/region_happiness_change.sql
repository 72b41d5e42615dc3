WITH i AS ({{integrated_countries}}),
f AS (SELECT i.* REPLACE (coalesce(happiness_2019, (SELECT avg(happiness_2019) FROM i)) AS happiness_2019) FROM i),
a AS (SELECT f.* FROM f JOIN gdp_wide g ON g.country_name = f.country
      WHERE f.region IS DISTINCT FROM 'Northern Reach')
SELECT region, avg(happiness_score) AS mean_2015, avg(happiness_2019) AS mean_2019,
       avg(happiness_2019) - avg(happiness_score) AS difference
FROM a GROUP BY region
