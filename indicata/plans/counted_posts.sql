WITH r AS ({{resolve_country_places}}),
m AS (SELECT place_id, country FROM r
      UNION ALL
      SELECT p.place_id, r.country FROM places p JOIN r ON p.contained_in = r.place_id)
SELECT DISTINCT po.post_id, po.created_at, po.received_at, m.country,
       DATE '1970-01-01' + CAST(floor(epoch_us(po.created_at) / 86400000000) AS INTEGER) AS day
FROM posts po JOIN m ON m.place_id = po.place_id
WHERE po.lang = 'en' AND po.text IS NOT NULL
