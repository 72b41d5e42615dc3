WITH b AS (SELECT i AS bin, 35.0 + 5.0 * i AS lo, 40.0 + 5.0 * i AS hi FROM range(0, 11) t(i)),
v AS (SELECT life_expectancy AS v FROM health
      WHERE life_expectancy IS NOT NULL AND life_expectancy >= 35 AND life_expectancy <= 90)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi,
       count(v.v) AS count
FROM b LEFT JOIN v ON v.v >= b.lo AND (v.v < b.hi OR (b.bin = 10 AND v.v = b.hi))
GROUP BY b.bin, b.lo, b.hi
