SELECT * FROM ({{daily_country_sentiment}}) WHERE n_posts > 0
