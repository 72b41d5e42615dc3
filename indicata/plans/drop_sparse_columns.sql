WITH c AS ({{null_counts}})
SELECT column_name, null_count / row_count AS null_share,
       (null_count / row_count > 0.2 AND column_name NOT IN ('country', 'year')) AS dropped
FROM c
