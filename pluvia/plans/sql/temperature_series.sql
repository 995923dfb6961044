WITH c AS (SELECT city_name FROM forecasts GROUP BY city_name ORDER BY min(date), city_name LIMIT 5),
v AS (SELECT city_name, date, arg_min(temperature, id) AS temperature FROM forecasts
      WHERE city_name IN (SELECT city_name FROM c) GROUP BY 1, 2),
d AS (SELECT DISTINCT date FROM forecasts)
SELECT d.date, c.city_name, v.temperature FROM d CROSS JOIN c
LEFT JOIN v ON v.city_name = c.city_name AND v.date = d.date
