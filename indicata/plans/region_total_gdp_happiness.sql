WITH a AS ({{analysis_countries}}),
f AS (SELECT regr_count(CAST(happiness_score AS DOUBLE), gdp_total) AS n, regr_sxx(CAST(happiness_score AS DOUBLE), gdp_total) AS sxx,
             regr_syy(CAST(happiness_score AS DOUBLE), gdp_total) AS syy, regr_sxy(CAST(happiness_score AS DOUBLE), gdp_total) AS sxy,
             regr_avgx(CAST(happiness_score AS DOUBLE), gdp_total) AS mx, regr_avgy(CAST(happiness_score AS DOUBLE), gdp_total) AS my FROM a),
c AS (SELECT n AS fit_n,
             CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx END AS slope,
             CASE WHEN n >= 2 AND sxx <> 0 THEN my - (sxy / sxx) * mx END AS intercept,
             CASE WHEN n >= 2 AND sxx <> 0 AND syy <> 0 THEN (sxy * sxy) / (sxx * syy) END AS r2
      FROM f)
SELECT a.region, count(gdp_total) AS n, avg(gdp_total) AS mean_gdp_total, c.fit_n, c.slope, c.intercept, c.r2
FROM a, c GROUP BY a.region, c.fit_n, c.slope, c.intercept, c.r2
