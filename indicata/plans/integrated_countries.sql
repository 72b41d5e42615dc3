WITH h AS (SELECT DISTINCT * FROM health),
cur AS (SELECT * FROM h WHERE year = 2015),
base AS (SELECT country, life_expectancy AS life_expectancy_2000 FROM h WHERE year = 2000)
SELECT s.country, s.region, s.happiness_rank, s.happiness_score, s.standard_error,
       s.economy_gdp_per_capita, s.family, s.health_life_expectancy, s.freedom,
       s.trust_government_corruption, s.generosity, s.dystopia_residual,
       c.status, c.life_expectancy, c.adult_mortality, c.infant_deaths, c.alcohol,
       c.percentage_expenditure, c.hepatitis_b, c.measles, c.bmi, c.under_five_deaths, c.polio,
       c.total_expenditure, c.diphtheria, c.hiv_aids, c.gdp AS health_gdp,
       c.population AS health_population, c.thinness_1_19_years, c.thinness_5_9_years,
       c.income_composition_of_resources, c.schooling,
       p.region AS profile_region, p.subregion AS profile_subregion, p.population, p.area, p.gini,
       p.real_growth_rating, p.literacy_rate, p.inflation, p.unemployment,
       s19.score AS happiness_2019, b.life_expectancy_2000
FROM survey_2015 s
JOIN cur c ON c.country = s.country
JOIN profile p ON p.name = s.country
LEFT JOIN survey_2019 s19 ON s19.country_or_region = s.country
LEFT JOIN base b ON b.country = s.country
