SELECT city_name, count(DISTINCT CAST(datetime AS DATE)) AS days
FROM observations GROUP BY city_name
