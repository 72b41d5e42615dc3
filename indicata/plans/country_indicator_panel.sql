WITH s15 AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (country, region))::DOUBLE, country FROM survey_2015)
  ON COLUMNS(* EXCLUDE (country)) INTO NAME indicator VALUE value
), s19 AS (
  UNPIVOT (SELECT country_or_region AS country, overall_rank::DOUBLE AS happiness_rank, score AS happiness_score,
                  gdp_per_capita AS economy_gdp_per_capita, social_support AS family,
                  healthy_life_expectancy AS health_life_expectancy, freedom_to_make_life_choices AS freedom,
                  generosity, perceptions_of_corruption AS trust_government_corruption FROM survey_2019)
  ON COLUMNS(* EXCLUDE (country)) INTO NAME indicator VALUE value
), h AS (
  UNPIVOT (SELECT DISTINCT COLUMNS(* EXCLUDE (country, year, status))::DOUBLE, country, year FROM health)
  ON COLUMNS(* EXCLUDE (country, year)) INTO NAME indicator VALUE value
), g AS (
  UNPIVOT (SELECT * EXCLUDE (country_code, indicator_name) FROM gdp_wide)
  ON COLUMNS(* EXCLUDE (country_name)) INTO NAME y VALUE value
), long AS (
  SELECT country, 2015 AS year, 'survey_2015' AS source, indicator, value FROM s15
  UNION ALL SELECT country, 2019, 'survey_2019', indicator, value FROM s19
  UNION ALL SELECT country, year, 'health', indicator, value FROM h
  UNION ALL SELECT country_name, substr(y, 2)::INT, 'gdp_wide', 'gdp_per_capita', value FROM g
)
SELECT country, region, year, source, indicator, value FROM long JOIN (SELECT country, region FROM survey_2015) USING (country)
