SELECT i.* EXCLUDE (real_growth_rating, literacy_rate, inflation, unemployment),
       TRY_CAST(regexp_extract(real_growth_rating, '([0-9]+)', 1) AS DOUBLE) AS real_growth,
       TRY_CAST(regexp_extract(literacy_rate, '([0-9]+)', 1) AS DOUBLE) AS literacy,
       TRY_CAST(regexp_extract(inflation, '([-0-9.]+)', 1) AS DOUBLE) AS inflation,
       CASE WHEN unemployment IN ('N.A.', 'n.a.', 'NaN') THEN NULL
            ELSE TRY_CAST(regexp_extract(unemployment, '([0-9]+)', 1) AS DOUBLE) END AS unemployment
FROM ({{integrated_countries}}) i
