SELECT city_name, position, id, date, temperature, rainfall FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city_name ORDER BY date, id) AS INTEGER) AS position FROM forecasts) t
WHERE position <= 7
