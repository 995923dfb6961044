SELECT id, city_name, datetime, temperature, rainfall, rank FROM (
  SELECT id, city_name, datetime, temperature, rainfall, wind_speed, humidity,
         CAST(row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS INTEGER) AS rank
  FROM observations) t
WHERE rank <= 5
