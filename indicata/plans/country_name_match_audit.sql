WITH names AS (
  SELECT DISTINCT 'survey_2019' AS source, country_or_region AS name FROM survey_2019
  UNION SELECT DISTINCT 'health', country FROM health
  UNION SELECT DISTINCT 'profile', name FROM profile
  UNION SELECT DISTINCT 'gdp_wide', country_name FROM gdp_wide
), norm AS (
  SELECT source, name,
         replace(regexp_replace(regexp_replace(trim(lower(name), E' \t\n\r\x0B\f'), '^the ', ''), '\.$', ''), '&', 'and') AS key
  FROM names WHERE name IS NOT NULL
), countries AS (
  SELECT country,
         replace(regexp_replace(regexp_replace(trim(lower(country), E' \t\n\r\x0B\f'), '^the ', ''), '\.$', ''), '&', 'and') AS key
  FROM survey_2015
), pairs AS (
  SELECT c.country, c.key, s.source
  FROM countries c CROSS JOIN (VALUES ('survey_2019'), ('health'), ('profile'), ('gdp_wide')) s(source)
)
SELECT p.country, p.source,
       (SELECT min(n.name) FROM norm n WHERE n.source = p.source AND n.key = p.key) AS near_match
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.source = p.source AND n.name = p.country)
