SELECT DISTINCT city_name FROM forecasts
WHERE city_name NOT IN (SELECT city_name FROM city_coords)
