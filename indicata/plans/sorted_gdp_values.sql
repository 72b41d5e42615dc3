WITH a AS ({{analysis_countries}})
SELECT row_number() OVER (ORDER BY gdp_per_capita ASC NULLS LAST, country) AS position,
       country, gdp_per_capita
FROM a
