WITH trusted AS (
  UNPIVOT (SELECT * EXCLUDE (country_code, indicator_name) FROM gdp_wide)
  ON COLUMNS(* EXCLUDE (country_name)) INTO NAME y VALUE trusted_gdp
)
SELECT country, year, gdp AS health_gdp, trusted_gdp, gdp / trusted_gdp AS ratio
FROM (SELECT DISTINCT country, year, gdp FROM health WHERE gdp IS NOT NULL)
JOIN trusted ON country_name = country AND y = 'y' || year
WHERE trusted_gdp > 0 AND (gdp / trusted_gdp < 0.1 OR gdp / trusted_gdp > 10)
