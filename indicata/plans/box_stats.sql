WITH l AS (SELECT 'hepatitis_b' AS column_name, CAST(hepatitis_b AS DOUBLE) AS value FROM health
UNION ALL SELECT 'polio' AS column_name, CAST(polio AS DOUBLE) AS value FROM health
UNION ALL SELECT 'diphtheria' AS column_name, CAST(diphtheria AS DOUBLE) AS value FROM health
UNION ALL SELECT 'measles' AS column_name, CAST(measles AS DOUBLE) AS value FROM health
UNION ALL SELECT 'hiv_aids' AS column_name, CAST(hiv_aids AS DOUBLE) AS value FROM health
UNION ALL SELECT 'adult_mortality' AS column_name, CAST(adult_mortality AS DOUBLE) AS value FROM health
UNION ALL SELECT 'gdp' AS column_name, CAST(gdp AS DOUBLE) AS value FROM health),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(l.value) FILTER (WHERE l.value >= f.lower_fence) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= f.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE l.value < f.lower_fence OR l.value > f.upper_fence) AS outliers
FROM f JOIN l USING (column_name)
GROUP BY f.column_name, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence
