WITH weeks AS (
  SELECT country, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS posts, avg(polarity) AS mean_polarity,
         var_samp(polarity) / count(*) AS error2
  FROM (SELECT DISTINCT ON (post_id) * FROM ({{counted_posts}}) ORDER BY post_id, received_at)
  JOIN ({{english_polarity}}) USING (post_id)
  GROUP BY ALL
)
SELECT w.country, w.week, w.posts, w.mean_polarity, w.mean_polarity - b.mean_polarity AS change,
       sqrt(w.error2 + b.error2) AS change_error
FROM weeks w LEFT JOIN weeks b ON b.country = w.country AND b.week = w.week - 7
