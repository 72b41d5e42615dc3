WITH p AS ({{parsed_integrated_countries}}),
g AS (SELECT avg(happiness_2019) AS h FROM p),
r AS (SELECT region, avg(unemployment) AS u FROM p GROUP BY region),
rs AS (SELECT region, status, median(literacy) AS l, median(real_growth) AS rg,
              avg(inflation) AS i, avg(gini) AS gi
       FROM p GROUP BY region, status),
f AS (
  SELECT p.* EXCLUDE (happiness_2019, unemployment, literacy, real_growth, inflation, gini,
                      alcohol, total_expenditure, health_population, profile_region,
                      profile_subregion, health_gdp),
         coalesce(p.happiness_2019, g.h) AS happiness_2019,
         coalesce(p.unemployment, r.u) AS unemployment,
         coalesce(p.literacy, rs.l) AS literacy,
         coalesce(p.real_growth, rs.rg) AS real_growth,
         coalesce(p.inflation, rs.i) AS inflation,
         coalesce(p.gini, rs.gi) AS gini
  FROM p CROSS JOIN g
  LEFT JOIN r ON r.region = p.region
  LEFT JOIN rs ON rs.region = p.region AND rs.status = p.status
  WHERE p.region IS DISTINCT FROM 'Northern Reach'
),
w AS (SELECT f.*, gw.y2015 AS gdp_per_capita FROM f JOIN gdp_wide gw ON gw.country_name = f.country),
c AS (SELECT avg(thinness_1_19_years) AS t1, avg(thinness_5_9_years) AS t5, avg(bmi) AS b
      FROM w WHERE region = 'Southern Steppe'),
hb AS (SELECT region, median(hepatitis_b) AS m FROM w GROUP BY region)
SELECT w.country,
       w.region,
       w.happiness_rank,
       w.happiness_score,
       w.standard_error,
       w.economy_gdp_per_capita,
       w.family,
       w.health_life_expectancy,
       w.freedom,
       w.trust_government_corruption,
       w.generosity,
       w.dystopia_residual,
       w.status,
       w.life_expectancy,
       w.adult_mortality,
       w.infant_deaths,
       w.percentage_expenditure,
       coalesce(w.hepatitis_b, hb.m) AS hepatitis_b,
       w.measles,
       CASE WHEN w.country = 'Dunmere' THEN c.b ELSE w.bmi END AS bmi,
       w.under_five_deaths,
       w.polio,
       w.diphtheria,
       w.hiv_aids,
       CASE WHEN w.country = 'Dunmere' THEN c.t1 ELSE w.thinness_1_19_years END AS thinness_1_19_years,
       CASE WHEN w.country = 'Dunmere' THEN c.t5 ELSE w.thinness_5_9_years END AS thinness_5_9_years,
       w.income_composition_of_resources,
       w.schooling,
       w.population,
       w.area,
       w.gini,
       w.inflation,
       w.unemployment,
       w.happiness_2019,
       w.life_expectancy_2000,
       w.real_growth,
       w.literacy,
       w.gdp_per_capita
FROM w CROSS JOIN c LEFT JOIN hb ON hb.region = w.region
