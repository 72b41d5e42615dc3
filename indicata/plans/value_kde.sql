WITH v AS (SELECT life_expectancy AS x FROM health WHERE life_expectancy IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT s.*, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS INTEGER) AS point,
             CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199.0) END AS x
      FROM p, range(0, 200) t(i))
SELECT g.point, g.x,
       sum(exp(-0.5 * pow((g.x - v.x) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM g, p, v
GROUP BY g.point, g.x, p.n, p.h
