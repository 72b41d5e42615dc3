WITH rated AS (
  SELECT post_id, arg_min(sentiment_label::INT, (rated_at, rater, sentiment_label)) AS label FROM post_ratings GROUP BY post_id
), english AS (
  SELECT DISTINCT ON (post_id) post_id, text FROM posts
  WHERE lang = 'en' AND text IS NOT NULL ORDER BY post_id, received_at
), scored AS (
  SELECT label, CASE WHEN polarity > 1e-9 THEN 1 WHEN polarity < -1e-9 THEN -1 ELSE 0 END AS scored_label
  FROM rated JOIN english USING (post_id) JOIN ({{english_polarity}}) USING (post_id)
), grid AS (SELECT a.x AS label, b.x AS scored_label FROM (VALUES (-1), (0), (1)) a(x), (VALUES (-1), (0), (1)) b(x)),
counts AS (SELECT g.label, g.scored_label, count(s.label) AS posts
           FROM grid g LEFT JOIN scored s ON s.label = g.label AND s.scored_label = g.scored_label GROUP BY ALL)
SELECT label, scored_label, posts, posts / nullif(sum(posts) OVER (PARTITION BY label), 0) AS share FROM counts
