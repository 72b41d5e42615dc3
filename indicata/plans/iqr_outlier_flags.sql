WITH h AS (SELECT DISTINCT * FROM health),
l AS (SELECT country, year, 'hepatitis_b' AS column_name, CAST(hepatitis_b AS DOUBLE) AS value FROM h
UNION ALL SELECT country, year, 'polio' AS column_name, CAST(polio AS DOUBLE) AS value FROM h
UNION ALL SELECT country, year, 'diphtheria' AS column_name, CAST(diphtheria AS DOUBLE) AS value FROM h
UNION ALL SELECT country, year, 'measles' AS column_name, CAST(measles AS DOUBLE) AS value FROM h
UNION ALL SELECT country, year, 'hiv_aids' AS column_name, CAST(hiv_aids AS DOUBLE) AS value FROM h
UNION ALL SELECT country, year, 'adult_mortality' AS column_name, CAST(adult_mortality AS DOUBLE) AS value FROM h),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM l GROUP BY column_name),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.country, l.year, l.column_name,
       coalesce(l.value < f.lo, false) AS low, coalesce(l.value > f.hi, false) AS high,
       coalesce(l.value < f.lo, false) OR coalesce(l.value > f.hi, false) AS outlier
FROM l JOIN f USING (column_name)
