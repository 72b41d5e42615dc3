WITH f AS (
  SELECT post_id, min(created_at) AS created_at, min(received_at) AS received_at
  FROM posts GROUP BY post_id
), d AS (
  SELECT *, CAST(floor(epoch_us(created_at) / 86400000000) AS BIGINT) AS dn FROM f
)
SELECT DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, count(*) AS posts,
       count(*) FILTER (WHERE epoch_us(received_at) >= (dn + 2) * 86400000000) AS late_posts,
       max(CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM d GROUP BY dn
