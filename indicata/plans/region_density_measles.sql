WITH a AS ({{analysis_countries}}),
f AS (SELECT regr_count(CAST(measles AS DOUBLE), population_density) AS n, regr_sxx(CAST(measles AS DOUBLE), population_density) AS sxx,
             regr_syy(CAST(measles AS DOUBLE), population_density) AS syy, regr_sxy(CAST(measles AS DOUBLE), population_density) AS sxy,
             regr_avgx(CAST(measles AS DOUBLE), population_density) AS mx, regr_avgy(CAST(measles AS DOUBLE), population_density) AS my FROM a),
c AS (SELECT n AS fit_n,
             CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx END AS slope,
             CASE WHEN n >= 2 AND sxx <> 0 THEN my - (sxy / sxx) * mx END AS intercept,
             CASE WHEN n >= 2 AND sxx <> 0 AND syy <> 0 THEN (sxy * sxy) / (sxx * syy) END AS r2
      FROM f)
SELECT a.region, count(population_density) AS n, avg(population_density) AS mean_density, c.fit_n, c.slope, c.intercept, c.r2
FROM a, c GROUP BY a.region, c.fit_n, c.slope, c.intercept, c.r2
