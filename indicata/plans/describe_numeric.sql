WITH l AS ({{health_measures_long}})
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY column_name
