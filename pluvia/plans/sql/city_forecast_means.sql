SELECT city_name, avg(temperature) AS avg_temperature, avg(rainfall) AS avg_rainfall,
       count(*) AS n_rows FROM forecasts GROUP BY city_name
