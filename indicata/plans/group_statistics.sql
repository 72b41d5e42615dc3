WITH h AS (SELECT DISTINCT * FROM health)
SELECT status, year, count(life_expectancy) AS n, avg(life_expectancy) AS mean_life_expectancy,
       median(life_expectancy) AS median_life_expectancy, avg(adult_mortality) AS mean_adult_mortality
FROM h GROUP BY status, year
