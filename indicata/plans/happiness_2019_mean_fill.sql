WITH i AS ({{integrated_countries}})
SELECT country, coalesce(happiness_2019, (SELECT avg(happiness_2019) FROM i)) AS happiness_2019
FROM i
