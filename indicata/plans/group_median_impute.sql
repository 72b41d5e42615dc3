WITH p AS ({{parsed_integrated_countries}}),
s AS (SELECT region, status, median(literacy) AS m FROM p GROUP BY region, status)
SELECT p.country, p.region, p.status, coalesce(p.literacy, s.m) AS literacy
FROM p LEFT JOIN s ON s.region = p.region AND s.status = p.status
