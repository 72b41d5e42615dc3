WITH known AS (
  UNPIVOT (SELECT DISTINCT country, year,
                  COLUMNS(* EXCLUDE (country, year, status, schooling, income_composition_of_resources))::DOUBLE,
                  nullif(schooling, 0) AS schooling,
                  nullif(income_composition_of_resources, 0) AS income_composition_of_resources
           FROM health WHERE year BETWEEN 2000 AND 2015)
  ON COLUMNS(* EXCLUDE (country, year)) INTO NAME measure VALUE v
),
grid AS (
  SELECT country, CAST(y AS INTEGER) AS year, measure
  FROM (SELECT DISTINCT country FROM health WHERE year BETWEEN 2000 AND 2015), range(2000, 2016) AS years(y),
       (SELECT DISTINCT measure FROM known)
),
near AS (
  SELECT g.country, g.year, g.measure,
         max(k.year) FILTER (k.year <= g.year) AS y0, arg_max(v, k.year) FILTER (k.year <= g.year) AS v0,
         min(k.year) FILTER (k.year >= g.year) AS y1, arg_min(v, k.year) FILTER (k.year >= g.year) AS v1
  FROM grid g LEFT JOIN known k ON k.country = g.country AND k.measure = g.measure
  GROUP BY ALL
),
filled AS (
  SELECT country, year, measure,
         CASE WHEN y0 < y1 THEN v0 + (v1 - v0) * (year - y0) / (y1 - y0) ELSE coalesce(v0, v1) END AS v,
         CAST(coalesce(y0, y1) IS NOT NULL AND coalesce(y0 <> year, TRUE) AS INTEGER) AS was_filled
  FROM near
)
SELECT country, year, life_expectancy, adult_mortality, infant_deaths, alcohol, percentage_expenditure, hepatitis_b, measles,
       bmi, under_five_deaths, polio, total_expenditure, diphtheria, hiv_aids, gdp, population, thinness_1_19_years,
       thinness_5_9_years, income_composition_of_resources, schooling, n.filled
FROM (PIVOT (SELECT country, year, measure, v FROM filled) ON measure USING first(v))
JOIN (SELECT country, year, CAST(sum(was_filled) AS INTEGER) AS filled FROM filled GROUP BY ALL) n USING (country, year)
