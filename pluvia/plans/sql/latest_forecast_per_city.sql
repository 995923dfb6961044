SELECT city_name, id, date, temperature, rainfall, confidence FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY date DESC, id) AS rn
  FROM forecasts) t WHERE rn = 1) l
