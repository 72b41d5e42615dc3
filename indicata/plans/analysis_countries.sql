WITH r AS (
  SELECT p.* EXCLUDE (health_gdp), g.y2015 AS gdp_per_capita
  FROM ({{parsed_integrated_countries}}) p
  JOIN gdp_wide g ON g.country_name = p.country
  WHERE p.region IS DISTINCT FROM 'Northern Reach'
), f AS (
  SELECT r.*, gdp_per_capita * population AS gdp_total,
         CASE WHEN area <> 0 THEN population / area END AS population_density,
         (life_expectancy - 20.0) / 65.0 AS life_expectancy_index,
         schooling / 18.0 AS schooling_index
  FROM r
), g AS (
  SELECT f.*, CASE WHEN schooling_index * life_expectancy_index <> 0
                   THEN pow(income_composition_of_resources, 3) / (schooling_index * life_expectancy_index)
              END AS income_index
  FROM f
)
SELECT g.*, income_index * 74900.0 + 100.0 AS gni_per_capita FROM g
