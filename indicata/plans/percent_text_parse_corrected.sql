WITH t AS (
  SELECT row_index, name,
         translate(real_growth_rating, '–−', '--') AS real_growth,
         translate(literacy_rate, '–−', '--') AS literacy,
         translate(inflation, '–−', '--') AS inflation,
         translate(unemployment, '–−', '--') AS unemployment
  FROM profile
)
SELECT row_index, name,
  CASE WHEN real_growth IS NULL OR regexp_matches(real_growth, '^\s*$') OR real_growth = 'NaN'
            OR regexp_matches(real_growth, '^\s*[nN]\.[aA]\.') THEN NULL
       ELSE TRY_CAST(regexp_extract(real_growth, '(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))', 1) AS DOUBLE) END AS real_growth,
  CASE WHEN literacy IS NULL OR regexp_matches(literacy, '^\s*$') OR literacy = 'NaN'
            OR regexp_matches(literacy, '^\s*[nN]\.[aA]\.') THEN NULL
       ELSE TRY_CAST(regexp_extract(literacy, '(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))', 1) AS DOUBLE) END AS literacy,
  CASE WHEN inflation IS NULL OR regexp_matches(inflation, '^\s*$') OR inflation = 'NaN'
            OR regexp_matches(inflation, '^\s*[nN]\.[aA]\.') THEN NULL
       ELSE TRY_CAST(regexp_extract(inflation, '(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))', 1) AS DOUBLE) END AS inflation,
  CASE WHEN unemployment IS NULL OR regexp_matches(unemployment, '^\s*$') OR unemployment = 'NaN'
            OR regexp_matches(unemployment, '^\s*[nN]\.[aA]\.') THEN NULL
       ELSE TRY_CAST(regexp_extract(unemployment, '(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))', 1) AS DOUBLE) END AS unemployment
FROM t
