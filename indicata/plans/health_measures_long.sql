SELECT 'life_expectancy' AS column_name, CAST(life_expectancy AS DOUBLE) AS value FROM health
UNION ALL SELECT 'adult_mortality' AS column_name, CAST(adult_mortality AS DOUBLE) AS value FROM health
UNION ALL SELECT 'infant_deaths' AS column_name, CAST(infant_deaths AS DOUBLE) AS value FROM health
UNION ALL SELECT 'alcohol' AS column_name, CAST(alcohol AS DOUBLE) AS value FROM health
UNION ALL SELECT 'percentage_expenditure' AS column_name, CAST(percentage_expenditure AS DOUBLE) AS value FROM health
UNION ALL SELECT 'hepatitis_b' AS column_name, CAST(hepatitis_b AS DOUBLE) AS value FROM health
UNION ALL SELECT 'measles' AS column_name, CAST(measles AS DOUBLE) AS value FROM health
UNION ALL SELECT 'bmi' AS column_name, CAST(bmi AS DOUBLE) AS value FROM health
UNION ALL SELECT 'under_five_deaths' AS column_name, CAST(under_five_deaths AS DOUBLE) AS value FROM health
UNION ALL SELECT 'polio' AS column_name, CAST(polio AS DOUBLE) AS value FROM health
UNION ALL SELECT 'total_expenditure' AS column_name, CAST(total_expenditure AS DOUBLE) AS value FROM health
UNION ALL SELECT 'diphtheria' AS column_name, CAST(diphtheria AS DOUBLE) AS value FROM health
UNION ALL SELECT 'hiv_aids' AS column_name, CAST(hiv_aids AS DOUBLE) AS value FROM health
UNION ALL SELECT 'gdp' AS column_name, CAST(gdp AS DOUBLE) AS value FROM health
UNION ALL SELECT 'population' AS column_name, CAST(population AS DOUBLE) AS value FROM health
UNION ALL SELECT 'thinness_1_19_years' AS column_name, CAST(thinness_1_19_years AS DOUBLE) AS value FROM health
UNION ALL SELECT 'thinness_5_9_years' AS column_name, CAST(thinness_5_9_years AS DOUBLE) AS value FROM health
UNION ALL SELECT 'income_composition_of_resources' AS column_name, CAST(income_composition_of_resources AS DOUBLE) AS value FROM health
UNION ALL SELECT 'schooling' AS column_name, CAST(schooling AS DOUBLE) AS value FROM health
