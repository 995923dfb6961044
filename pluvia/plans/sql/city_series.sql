SELECT date, arg_min(temperature, id) AS temperature, arg_min(rainfall, id) AS rainfall
FROM forecasts WHERE city_name = 'Malinawon City' GROUP BY date
