SELECT l.city_name, c.lat, c.lon, l.date, l.temperature, l.rainfall,
       CASE WHEN l.temperature > 35 THEN 'Hot' WHEN l.temperature > 30 THEN 'Warm' WHEN l.temperature > 25 THEN 'Mild' WHEN l.temperature > 20 THEN 'Cool' ELSE 'Cold' END AS temp_band, CASE WHEN l.rainfall > 20 THEN 'Heavy' WHEN l.rainfall > 10 THEN 'Moderate' WHEN l.rainfall > 5 THEN 'Light' WHEN l.rainfall > 1 THEN 'Very Light' ELSE 'None' END AS rain_band
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY date DESC, id) AS rn
  FROM forecasts) t WHERE rn = 1) l JOIN city_coords c ON c.city_name = l.city_name
