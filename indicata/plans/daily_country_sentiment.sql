WITH c AS ({{counted_posts}}),
d AS (SELECT DISTINCT post_id, created_at, country, day FROM c),
k AS (SELECT country, day, post_id,
             row_number() OVER (PARTITION BY country, day ORDER BY created_at DESC, post_id DESC) AS rk
      FROM d),
s AS (SELECT k.country, k.day, sum(pp.polarity) AS total, count(*) AS n, avg(pp.polarity) AS mean
      FROM k JOIN ({{post_polarity}}) pp ON pp.post_id = k.post_id
      WHERE k.rk <= 5 GROUP BY k.country, k.day),
g AS (SELECT r.country, CAST(gs.day AS DATE) AS day
      FROM ({{resolve_country_places}}) r,
           generate_series(DATE '2020-12-30', (SELECT max(day) FROM c), INTERVAL 1 DAY) gs(day))
SELECT g.country, g.day, coalesce(s.total / 5.0, 0.0) AS average, coalesce(s.n, 0) AS n_posts,
       s.mean AS mean_polarity
FROM g LEFT JOIN s ON s.country = g.country AND s.day = g.day
