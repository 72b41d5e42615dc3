SELECT CAST(row_number() OVER (ORDER BY happiness_score DESC, country) AS INTEGER) AS position,
       country, region, happiness_score
FROM survey_2015
ORDER BY happiness_score DESC, country
LIMIT 5
