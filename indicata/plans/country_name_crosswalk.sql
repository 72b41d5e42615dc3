WITH names AS (
  SELECT 'survey_2015' AS source, country AS name FROM survey_2015
  UNION SELECT 'survey_2019', country_or_region FROM survey_2019
  UNION SELECT 'health', country FROM health
  UNION SELECT 'profile', name FROM profile
  UNION SELECT 'gdp_wide', country_name FROM gdp_wide
),
keyed AS (
  SELECT source, name,
         regexp_replace(replace(regexp_replace(regexp_replace(trim(lower(name)), '\.$', ''), '^the ', ''), '&', 'and'),
                        ', republic of$', ' rep') AS key
  FROM names WHERE name IS NOT NULL
),
common AS (
  SELECT key, min(name) AS smallest, min(name) FILTER (source = 'survey_2015') AS surveyed FROM keyed GROUP BY key
)
SELECT k.source, k.name,
       CASE WHEN s.name IS NOT NULL THEN k.name ELSE coalesce(surveyed, smallest) END AS country,
       CASE WHEN s.name IS NOT NULL THEN 'exact' WHEN surveyed IS NOT NULL THEN 'spelling' ELSE 'none' END AS match
FROM keyed k JOIN common USING (key)
LEFT JOIN keyed s ON s.source = 'survey_2015' AND s.name = k.name
