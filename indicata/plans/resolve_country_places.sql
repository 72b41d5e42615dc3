WITH c AS (
  SELECT s.country, p.place_id,
         row_number() OVER (PARTITION BY s.country
                            ORDER BY p.match_rank ASC NULLS LAST, p.place_id) AS r
  FROM survey_2015 s JOIN places p ON p.name = s.country AND p.place_type = 'country'
)
SELECT country, place_id FROM c WHERE r = 1
