WITH d AS (SELECT city_name, CAST(datetime AS DATE) AS date, avg(temperature) AS temperature,
         coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) AS rainfall,
         avg(wind_speed) AS wind_speed, avg(clouds_all) AS clouds_all, avg(visibility) AS visibility
  FROM (SELECT * FROM observations) o WHERE city_name IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
m AS (SELECT min(city_name) AS c FROM d WHERE lower(city_name) = 'malinawon city')
SELECT d.* FROM d JOIN m ON d.city_name = m.c
