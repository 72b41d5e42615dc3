WITH a AS ({{analysis_countries}})
SELECT region, avg(life_expectancy_2000) AS mean_2000, avg(life_expectancy) AS mean_2015,
       avg(life_expectancy) - avg(life_expectancy_2000) AS difference
FROM a GROUP BY region
