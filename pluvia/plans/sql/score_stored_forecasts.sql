WITH daily AS (
  SELECT city_name, CAST(datetime AS DATE) AS date, avg(temperature) AS temperature,
         coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) AS rainfall
  FROM observations WHERE city_name IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
counted AS (
  SELECT * FROM forecasts WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY created_at, city_name, date ORDER BY id) = 1),
scored AS (
  SELECT created_at, f.city_name, d.date IS NOT NULL AS observed, f.temperature - d.temperature AS t, f.rainfall - d.rainfall AS r
  FROM counted f LEFT JOIN daily d ON d.city_name = f.city_name AND d.date = f.date)
SELECT created_at, count(*) AS forecast_days, count(*) FILTER (WHERE observed) AS scored_days,
       count(DISTINCT city_name) FILTER (WHERE observed) AS scored_cities,
       avg(t) AS temperature_bias, avg(abs(t)) AS temperature_mae, sqrt(avg(t * t)) AS temperature_rmse,
       avg(r) AS rainfall_bias, avg(abs(r)) AS rainfall_mae, sqrt(avg(r * r)) AS rainfall_rmse
FROM scored GROUP BY created_at
