WITH l AS (
  SELECT 'measles' AS column_name, CAST(measles AS DOUBLE) AS value FROM health
  UNION ALL SELECT 'hiv_aids', CAST(hiv_aids AS DOUBLE) FROM health
  UNION ALL SELECT 'gdp', CAST(gdp AS DOUBLE) FROM health
  UNION ALL SELECT 'adult_mortality', CAST(adult_mortality AS DOUBLE) FROM health
)
SELECT column_name, unnest([0.01, 0.25, 0.5, 0.75, 0.99]) AS p,
       unnest(quantile_cont(value, [0.01, 0.25, 0.5, 0.75, 0.99])) AS value
FROM l GROUP BY column_name
