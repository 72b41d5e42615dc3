WITH h AS (SELECT DISTINCT * FROM health),
f AS (SELECT quantile_cont(measles, 0.75) + 1.5 * (quantile_cont(measles, 0.75) - quantile_cont(measles, 0.25)) AS hi FROM h)
SELECT country, year, CAST(measles AS DOUBLE) AS value FROM h WHERE measles > (SELECT hi FROM f)
