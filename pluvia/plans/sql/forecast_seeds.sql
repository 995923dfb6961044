WITH d AS (SELECT city_name, CAST(datetime AS DATE) AS date, avg(temperature) AS temperature,
         coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) AS rainfall,
         avg(wind_speed) AS wind_speed, avg(clouds_all) AS clouds_all, avg(visibility) AS visibility
  FROM (SELECT id, city_name, datetime, temperature,
         CASE WHEN lower(CAST(rainfall AS VARCHAR)) LIKE '%nan' THEN 0 ELSE coalesce(rainfall, 0) END AS rainfall,
         wind_speed, humidity, pressure,
         coalesce(visibility, (SELECT median(visibility) FROM observations)) AS visibility,
         clouds_all
  FROM observations) o WHERE city_name IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, CAST(date_diff('day', DATE '2026-04-30', date) + 5 AS INTEGER) AS step
      FROM d WHERE date BETWEEN DATE '2026-04-26' AND DATE '2026-04-30'),
ok AS (SELECT city_name FROM w GROUP BY city_name
       HAVING count(*) = 5 AND count(*) FILTER (WHERE temperature IS NULL OR rainfall IS NULL
              OR wind_speed IS NULL OR clouds_all IS NULL OR visibility IS NULL) = 0)
SELECT city_name, date, step, temperature, rainfall, wind_speed, clouds_all, visibility
FROM w WHERE city_name IN (SELECT city_name FROM ok)
