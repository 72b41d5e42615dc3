WITH lex AS (SELECT map(list(word), list(kind)) AS k, map(list(word), list(weight)) AS w FROM lexicon),
t AS (SELECT DISTINCT ON (post_id) post_id, regexp_extract_all(lower(text), '[a-z]+') AS toks
      FROM posts WHERE text IS NOT NULL AND lang = 'en' ORDER BY post_id, received_at),
v AS (
  SELECT post_id, list_filter(list_transform(toks, lambda x, i:
           CASE WHEN lex.k[x] = 'term' THEN lex.w[x] * (
             CASE WHEN i >= 2 AND lex.k[toks[i - 1]] = 'intensifier'
                    THEN lex.w[toks[i - 1]] * (CASE WHEN i >= 3 AND lex.k[toks[i - 2]] = 'negator'
                                                    THEN lex.w[toks[i - 2]] ELSE 1.0 END)
                  WHEN i >= 2 AND lex.k[toks[i - 1]] = 'negator' THEN lex.w[toks[i - 1]]
                  ELSE 1.0 END) END), lambda y: y IS NOT NULL) AS vals
  FROM t, lex
)
SELECT post_id,
       CASE WHEN len(vals) = 0 THEN 0.0
            ELSE greatest(-1.0, least(1.0, list_sum(vals) / len(vals))) END AS polarity,
       CAST(len(vals) AS INTEGER) AS n_terms
FROM v
