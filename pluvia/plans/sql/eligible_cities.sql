SELECT city_name, count(*) AS n_rows, count(DISTINCT CAST(datetime AS DATE)) AS n_days,
       count(DISTINCT CAST(datetime AS DATE)) > 5 AS can_train,
       count(DISTINCT CAST(datetime AS DATE)) >= 5 AS can_seed,
       count(*) >= 5 AS can_average
FROM observations GROUP BY city_name
