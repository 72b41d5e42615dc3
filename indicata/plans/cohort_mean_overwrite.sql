WITH r AS ({{countries_after_gdp_replacement}}),
c AS (SELECT avg(thinness_1_19_years) AS t1, avg(thinness_5_9_years) AS t5, avg(bmi) AS b
      FROM r WHERE region = 'Southern Steppe')
SELECT country,
       CASE WHEN country = 'Dunmere' THEN (SELECT t1 FROM c) ELSE thinness_1_19_years END AS thinness_1_19_years,
       CASE WHEN country = 'Dunmere' THEN (SELECT t5 FROM c) ELSE thinness_5_9_years END AS thinness_5_9_years,
       CASE WHEN country = 'Dunmere' THEN (SELECT b FROM c) ELSE bmi END AS bmi
FROM r
