WITH per_run AS (
  SELECT city_name, date, created_at, arg_min(temperature, id) AS t, arg_min(rainfall, id) AS r
  FROM forecasts WHERE created_at IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY city_name, date) AS runs,
         row_number() OVER (PARTITION BY city_name, date ORDER BY created_at DESC) AS k FROM per_run)
SELECT a.city_name, a.date, a.runs, a.t AS temperature, b.t AS previous_temperature, a.t - b.t AS temperature_change,
       a.r AS rainfall, b.r AS previous_rainfall, a.r - b.r AS rainfall_change
FROM ranked a JOIN ranked b ON a.city_name = b.city_name AND a.date = b.date AND a.k = 1 AND b.k = 2
