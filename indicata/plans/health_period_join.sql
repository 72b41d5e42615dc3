WITH h AS (SELECT DISTINCT * FROM health)
SELECT c.country, c.life_expectancy, b.life_expectancy AS life_expectancy_2000
FROM (SELECT * FROM h WHERE year = 2015) c
LEFT JOIN (SELECT * FROM h WHERE year = 2000) b ON b.country = c.country
