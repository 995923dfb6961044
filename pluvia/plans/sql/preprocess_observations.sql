SELECT *, CAST(hour(datetime) AS INTEGER) AS hour, CAST(day(datetime) AS INTEGER) AS day,
       CAST(month(datetime) AS INTEGER) AS month, CAST(dayofyear(datetime) AS INTEGER) AS day_of_year
FROM (SELECT id, city_name, datetime, temperature,
         CASE WHEN lower(CAST(rainfall AS VARCHAR)) LIKE '%nan' THEN 0 ELSE coalesce(rainfall, 0) END AS rainfall,
         wind_speed, humidity, pressure,
         coalesce(visibility, (SELECT median(visibility) FROM observations)) AS visibility,
         clouds_all
  FROM observations) p
