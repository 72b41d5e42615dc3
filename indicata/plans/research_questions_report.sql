WITH base AS (
  SELECT *, gdp_per_capita * population AS gdp_total, CASE WHEN area <> 0 THEN population / area END AS population_density,
         (schooling / 18.0) * ((life_expectancy - 20.0) / 65.0) AS indices
  FROM ({{cleaned_countries}})
),
c AS (
  SELECT *, CASE WHEN indices <> 0 THEN pow(income_composition_of_resources, 3) / indices END * 74900.0 + 100.0 AS gni_per_capita
  FROM base
),
fits AS (
  SELECT 1 AS question, 'literacy' AS measure, 'life_expectancy' AS factor, literacy::DOUBLE AS y, life_expectancy::DOUBLE AS x FROM c
  UNION ALL SELECT 1, 'literacy', 'hepatitis_b', literacy, hepatitis_b FROM c
  UNION ALL SELECT 1, 'literacy', 'measles', literacy, measles FROM c
  UNION ALL SELECT 1, 'literacy', 'hiv_aids', literacy, hiv_aids FROM c
  UNION ALL SELECT 1, 'literacy', 'diphtheria', literacy, diphtheria FROM c
  UNION ALL SELECT 1, 'literacy', 'polio', literacy, polio FROM c
  UNION ALL SELECT 2, 'happiness_score', 'gini', happiness_score, gini FROM c
  UNION ALL SELECT 2, 'happiness_score', 'unemployment', happiness_score, unemployment FROM c
  UNION ALL SELECT 4, 'population', 'area', population, area FROM c
  UNION ALL SELECT 5, 'unemployment', 'population', unemployment, population FROM c
  UNION ALL SELECT 5, 'unemployment', 'gdp_per_capita', unemployment, gdp_per_capita FROM c
  UNION ALL SELECT 7, 'happiness_score', 'life_expectancy', happiness_score, life_expectancy FROM c
  UNION ALL SELECT 8, 'happiness_score', 'gdp_total', happiness_score, gdp_total FROM c
  UNION ALL SELECT 9, 'measles', 'population_density', measles, population_density FROM c
),
s AS (
  SELECT question, measure, factor, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
         regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my
  FROM fits GROUP BY ALL
),
groups AS (
  SELECT 3 AS question, 'gdp_per_capita' AS measure, 'region' AS factor, region AS level, gdp_per_capita::DOUBLE AS y FROM c
  UNION ALL SELECT 3, 'adult_mortality', 'region', region, adult_mortality FROM c
  UNION ALL SELECT 6, 'schooling', 'status', status, schooling FROM c
  UNION ALL SELECT 8, 'gdp_total', 'region', region, gdp_total FROM c
  UNION ALL SELECT 9, 'population_density', 'region', region, population_density FROM c
  UNION ALL SELECT 10, 'gni_per_capita', 'region', region, gni_per_capita FROM c
  UNION ALL SELECT 10, 'gdp_per_capita', 'region', region, gdp_per_capita FROM c
  UNION ALL SELECT 11, 'happiness_score', 'region', region, happiness_score FROM c
  UNION ALL SELECT 11, 'happiness_2019', 'region', region, happiness_2019 FROM c
  UNION ALL SELECT 12, 'life_expectancy_2000', 'region', region, life_expectancy_2000 FROM c
  UNION ALL SELECT 12, 'life_expectancy', 'region', region, life_expectancy FROM c
)
SELECT question, measure, factor, 'all' AS level, n, NULL::DOUBLE AS mean,
       CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx <> 0 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx <> 0 AND syy <> 0 THEN (sxy * sxy) / (sxx * syy) END AS r2
FROM s
UNION ALL
SELECT question, measure, factor, level, count(y), avg(y), NULL, NULL, NULL FROM groups WHERE level IS NOT NULL GROUP BY ALL
