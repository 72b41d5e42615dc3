WITH l AS ({{health_measures_long}}),
m AS (SELECT column_name, count(value) AS n, avg(value) AS mu FROM l GROUP BY column_name),
c AS (SELECT l.column_name, m.n,
             avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3
      FROM l JOIN m USING (column_name) GROUP BY l.column_name, m.n),
s AS (SELECT column_name, n,
             CASE WHEN n > 0 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness FROM c)
SELECT column_name, n, skewness,
       CASE WHEN abs(skewness) > 1 THEN 'median' ELSE 'mean' END AS choice
FROM s
