SELECT year, count(*) FILTER (WHERE measles = 0) AS zero_rows, count(measles) AS nonnull_rows
FROM health GROUP BY year
