WITH r AS ({{countries_after_gdp_replacement}}),
s AS (SELECT region, median(hepatitis_b) AS m FROM r GROUP BY region)
SELECT r.country, r.region, coalesce(r.hepatitis_b, s.m) AS hepatitis_b
FROM r LEFT JOIN s ON s.region = r.region
