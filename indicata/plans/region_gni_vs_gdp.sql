WITH a AS ({{analysis_countries}})
SELECT region, avg(gdp_per_capita) AS mean_gdp_per_capita, avg(gni_per_capita) AS mean_gni_per_capita,
       avg(gni_per_capita) - avg(gdp_per_capita) AS difference
FROM a GROUP BY region
