WITH a AS ({{analysis_countries}})
SELECT region,
  count(gdp_per_capita) AS gdp_n, avg(gdp_per_capita) AS gdp_mean,
  avg(gdp_per_capita) - 1.96 * stddev_samp(gdp_per_capita) / sqrt(count(gdp_per_capita)) AS gdp_ci_low,
  avg(gdp_per_capita) + 1.96 * stddev_samp(gdp_per_capita) / sqrt(count(gdp_per_capita)) AS gdp_ci_high,
  count(adult_mortality) AS mortality_n, avg(adult_mortality) AS mortality_mean,
  avg(adult_mortality) - 1.96 * stddev_samp(adult_mortality) / sqrt(count(adult_mortality)) AS mortality_ci_low,
  avg(adult_mortality) + 1.96 * stddev_samp(adult_mortality) / sqrt(count(adult_mortality)) AS mortality_ci_high
FROM a GROUP BY region
