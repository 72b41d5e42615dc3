WITH h AS (SELECT DISTINCT * FROM health)
SELECT s.region, h.year, count(*) AS countries, avg(h.life_expectancy) AS mean_life_expectancy,
       avg(h.adult_mortality) AS mean_adult_mortality, avg(h.schooling) AS mean_schooling
FROM h JOIN survey_2015 s ON s.country = h.country
GROUP BY s.region, h.year
