SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'life_expectancy' AS column_name, count(*) FILTER (WHERE life_expectancy IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'adult_mortality' AS column_name, count(*) FILTER (WHERE adult_mortality IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'infant_deaths' AS column_name, count(*) FILTER (WHERE infant_deaths IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'alcohol' AS column_name, count(*) FILTER (WHERE alcohol IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'percentage_expenditure' AS column_name, count(*) FILTER (WHERE percentage_expenditure IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'hepatitis_b' AS column_name, count(*) FILTER (WHERE hepatitis_b IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'measles' AS column_name, count(*) FILTER (WHERE measles IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'bmi' AS column_name, count(*) FILTER (WHERE bmi IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'under_five_deaths' AS column_name, count(*) FILTER (WHERE under_five_deaths IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'polio' AS column_name, count(*) FILTER (WHERE polio IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'total_expenditure' AS column_name, count(*) FILTER (WHERE total_expenditure IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'diphtheria' AS column_name, count(*) FILTER (WHERE diphtheria IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'hiv_aids' AS column_name, count(*) FILTER (WHERE hiv_aids IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'gdp' AS column_name, count(*) FILTER (WHERE gdp IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'population' AS column_name, count(*) FILTER (WHERE population IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'thinness_1_19_years' AS column_name, count(*) FILTER (WHERE thinness_1_19_years IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'thinness_5_9_years' AS column_name, count(*) FILTER (WHERE thinness_5_9_years IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'income_composition_of_resources' AS column_name, count(*) FILTER (WHERE income_composition_of_resources IS NULL) AS null_count, count(*) AS row_count FROM health
UNION ALL SELECT 'schooling' AS column_name, count(*) FILTER (WHERE schooling IS NULL) AS null_count, count(*) AS row_count FROM health
