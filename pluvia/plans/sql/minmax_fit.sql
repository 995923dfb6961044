WITH d AS (SELECT city_name, CAST(datetime AS DATE) AS date, avg(temperature) AS temperature,
         coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) AS rainfall,
         avg(wind_speed) AS wind_speed, avg(clouds_all) AS clouds_all, avg(visibility) AS visibility
  FROM (SELECT id, city_name, datetime, temperature,
         CASE WHEN lower(CAST(rainfall AS VARCHAR)) LIKE '%nan' THEN 0 ELSE coalesce(rainfall, 0) END AS rainfall,
         wind_speed, humidity, pressure,
         coalesce(visibility, (SELECT median(visibility) FROM observations)) AS visibility,
         clouds_all
  FROM observations) o WHERE city_name IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
SELECT 'temperature' AS feature, min(temperature) AS min, max(temperature) AS max FROM d
UNION ALL SELECT 'rainfall', min(rainfall), max(rainfall) FROM d
UNION ALL SELECT 'wind_speed', min(wind_speed), max(wind_speed) FROM d
UNION ALL SELECT 'clouds_all', min(clouds_all), max(clouds_all) FROM d
UNION ALL SELECT 'visibility', min(visibility), max(visibility) FROM d
