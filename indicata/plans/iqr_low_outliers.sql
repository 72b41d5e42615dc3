WITH h AS (SELECT DISTINCT * FROM health),
f AS (SELECT quantile_cont(hepatitis_b, 0.25) - 1.5 * (quantile_cont(hepatitis_b, 0.75) - quantile_cont(hepatitis_b, 0.25)) AS lo FROM h)
SELECT country, year, CAST(hepatitis_b AS DOUBLE) AS value FROM h WHERE hepatitis_b < (SELECT lo FROM f)
