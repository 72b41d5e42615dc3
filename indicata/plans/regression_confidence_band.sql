WITH a AS ({{analysis_countries}}),
s AS (SELECT regr_count(happiness_score, life_expectancy) AS n,
             regr_sxx(happiness_score, life_expectancy) AS sxx,
             regr_syy(happiness_score, life_expectancy) AS syy,
             regr_sxy(happiness_score, life_expectancy) AS sxy,
             regr_avgx(happiness_score, life_expectancy) AS mx,
             regr_avgy(happiness_score, life_expectancy) AS my,
             min(life_expectancy) FILTER (WHERE happiness_score IS NOT NULL) AS lo,
             max(life_expectancy) FILTER (WHERE happiness_score IS NOT NULL) AS hi
      FROM a),
c AS (SELECT *, sxy / sxx AS slope, my - (sxy / sxx) * mx AS intercept,
             sqrt((syy - sxy * sxy / sxx) / (n - 2)) AS s FROM s WHERE n >= 3 AND sxx <> 0),
g AS (SELECT CAST(i AS INTEGER) AS point,
             CASE WHEN i = 99 THEN hi ELSE lo + i * ((hi - lo) / 99.0) END AS x, c.*
      FROM c, range(0, 100) t(i))
SELECT point, x, intercept + slope * x AS fit,
       intercept + slope * x - 1.96 * s * sqrt(1.0 / n + pow(x - mx, 2) / sxx) AS ci_low,
       intercept + slope * x + 1.96 * s * sqrt(1.0 / n + pow(x - mx, 2) / sxx) AS ci_high,
       n
FROM g
