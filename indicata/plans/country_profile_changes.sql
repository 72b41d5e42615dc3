WITH deliveries AS (
    SELECT DISTINCT source, country, delivered_at, status, region FROM country_deliveries
), observed AS (
    SELECT source, country, delivered_at, 'status' AS attribute, status AS value FROM deliveries WHERE status IS NOT NULL
    UNION ALL
    SELECT source, country, delivered_at, 'region', region FROM deliveries WHERE region IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, country, attribute ORDER BY delivered_at) AS n FROM observed
)
SELECT b.source, b.country, b.attribute, a.value AS old_value, b.value AS new_value,
       CAST(a.delivered_at AS TIMESTAMP) AS last_old_at, CAST(b.delivered_at AS TIMESTAMP) AS changed_at
FROM numbered a JOIN numbered b
  ON a.source = b.source AND a.country = b.country AND a.attribute = b.attribute AND b.n = a.n + 1
WHERE a.value <> b.value
