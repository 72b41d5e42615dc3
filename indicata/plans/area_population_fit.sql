WITH a AS ({{analysis_countries}}),
l AS (SELECT 'area' AS x_name, CAST(area AS DOUBLE) AS x, CAST(population AS DOUBLE) AS y FROM a),
s AS (SELECT x_name, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy, regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my
      FROM l GROUP BY x_name)
SELECT x_name, n,
       CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx <> 0 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx <> 0 AND syy <> 0 THEN (sxy * sxy) / (sxx * syy) END AS r2
FROM s
