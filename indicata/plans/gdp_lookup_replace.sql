SELECT country, region, gdp_per_capita FROM ({{countries_after_gdp_replacement}})
