WITH p AS ({{parsed_integrated_countries}}),
r AS (SELECT region, avg(unemployment) AS u FROM p GROUP BY region),
rs AS (SELECT region, status, median(literacy) AS l, median(real_growth) AS g,
              avg(inflation) AS i, avg(gini) AS gi
       FROM p GROUP BY region, status)
SELECT p.country, p.region, p.status,
       coalesce(p.unemployment, r.u) AS unemployment,
       coalesce(p.literacy, rs.l) AS literacy,
       coalesce(p.real_growth, rs.g) AS real_growth,
       coalesce(p.inflation, rs.i) AS inflation,
       coalesce(p.gini, rs.gi) AS gini
FROM p LEFT JOIN r ON r.region = p.region
LEFT JOIN rs ON rs.region = p.region AND rs.status = p.status
WHERE p.region IS DISTINCT FROM 'Northern Reach'
