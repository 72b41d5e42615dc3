WITH r AS (
  SELECT i.*, g.y2015 AS gdp_per_capita
  FROM ({{integrated_countries}}) i JOIN gdp_wide g ON g.country_name = i.country
), f AS (
  SELECT country, gdp_per_capita, gdp_per_capita * population AS gdp_total,
         CASE WHEN area <> 0 THEN population / area END AS population_density,
         (life_expectancy - 20.0) / 65.0 AS life_expectancy_index,
         schooling / 18.0 AS schooling_index, income_composition_of_resources AS hdi
  FROM r
), g AS (
  SELECT f.*, CASE WHEN schooling_index * life_expectancy_index <> 0
                   THEN pow(hdi, 3) / (schooling_index * life_expectancy_index) END AS income_index
  FROM f
)
SELECT country, gdp_per_capita, gdp_total, population_density, life_expectancy_index,
       schooling_index, income_index, income_index * 74900.0 + 100.0 AS gni_per_capita
FROM g
