SELECT i.* EXCLUDE (health_gdp), g.y2015 AS gdp_per_capita
FROM ({{integrated_countries}}) i
JOIN gdp_wide g ON g.country_name = i.country
WHERE i.region IS DISTINCT FROM 'Northern Reach'
