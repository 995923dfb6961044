WITH d AS (SELECT city_name, CAST(datetime AS DATE) AS date, avg(temperature) AS temperature,
         coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) AS rainfall,
         avg(wind_speed) AS wind_speed, avg(clouds_all) AS clouds_all, avg(visibility) AS visibility
  FROM (SELECT id, city_name, datetime, temperature,
         CASE WHEN lower(CAST(rainfall AS VARCHAR)) LIKE '%nan' THEN 0 ELSE coalesce(rainfall, 0) END AS rainfall,
         wind_speed, humidity, pressure,
         coalesce(visibility, (SELECT median(visibility) FROM observations)) AS visibility,
         clouds_all
  FROM observations) o WHERE city_name IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
b AS (SELECT min(temperature) AS temperature_lo, max(temperature) AS temperature_hi, min(rainfall) AS rainfall_lo, max(rainfall) AS rainfall_hi, min(wind_speed) AS wind_speed_lo, max(wind_speed) AS wind_speed_hi, min(clouds_all) AS clouds_all_lo, max(clouds_all) AS clouds_all_hi, min(visibility) AS visibility_lo, max(visibility) AS visibility_hi FROM d)
SELECT d.city_name, d.date, CASE WHEN b.temperature_hi = b.temperature_lo THEN d.temperature - b.temperature_lo ELSE (d.temperature - b.temperature_lo) / (b.temperature_hi - b.temperature_lo) END AS temperature, CASE WHEN b.rainfall_hi = b.rainfall_lo THEN d.rainfall - b.rainfall_lo ELSE (d.rainfall - b.rainfall_lo) / (b.rainfall_hi - b.rainfall_lo) END AS rainfall, CASE WHEN b.wind_speed_hi = b.wind_speed_lo THEN d.wind_speed - b.wind_speed_lo ELSE (d.wind_speed - b.wind_speed_lo) / (b.wind_speed_hi - b.wind_speed_lo) END AS wind_speed, CASE WHEN b.clouds_all_hi = b.clouds_all_lo THEN d.clouds_all - b.clouds_all_lo ELSE (d.clouds_all - b.clouds_all_lo) / (b.clouds_all_hi - b.clouds_all_lo) END AS clouds_all, CASE WHEN b.visibility_hi = b.visibility_lo THEN d.visibility - b.visibility_lo ELSE (d.visibility - b.visibility_lo) / (b.visibility_hi - b.visibility_lo) END AS visibility FROM d, b
