WITH d AS (SELECT DISTINCT * FROM health),
k AS (SELECT country, year, count(*) AS versions FROM d GROUP BY country, year),
r AS (
  SELECT d.country, d.year,
         CASE WHEN k.versions > 1 THEN 'conflict'
              WHEN d.year IS NULL OR d.year < 2000 OR d.year > 2015 THEN 'year'
              WHEN d.status IS NULL OR d.status NOT IN ('Developed', 'Developing') THEN 'status'
              WHEN coalesce(d.hepatitis_b < 0 OR d.hepatitis_b > 100, false)
                OR coalesce(d.polio < 0 OR d.polio > 100, false)
                OR coalesce(d.diphtheria < 0 OR d.diphtheria > 100, false) THEN 'coverage'
         END AS reason
  FROM d JOIN k ON k.country = d.country AND k.year = d.year
)
SELECT country, year, reason IS NULL AS valid, reason FROM r
