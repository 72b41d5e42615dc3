WITH p AS ({{parsed_integrated_countries}}),
s AS (SELECT region, avg(unemployment) AS m FROM p GROUP BY region)
SELECT p.country, p.region, coalesce(p.unemployment, s.m) AS unemployment
FROM p LEFT JOIN s ON s.region = p.region
