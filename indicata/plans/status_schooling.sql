WITH a AS ({{analysis_countries}})
SELECT status, count(schooling) AS n, avg(schooling) AS mean,
  avg(schooling) - 1.96 * stddev_samp(schooling) / sqrt(count(schooling)) AS ci_low,
  avg(schooling) + 1.96 * stddev_samp(schooling) / sqrt(count(schooling)) AS ci_high
FROM a GROUP BY status
