WITH r AS (SELECT * FROM (SELECT id, city_name, datetime, temperature, rainfall, wind_speed, humidity,
         CAST(row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS INTEGER) AS rank
  FROM observations) t WHERE rank <= 5)
SELECT city_name, count(*) AS n, avg(temperature) AS temperature,
       coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) / count(rainfall) AS rainfall,
       avg(wind_speed) AS wind_speed, avg(humidity) AS humidity,
       stddev_pop(temperature) AS temp_sd,
       greatest(0.6, least(0.95, 1 - stddev_pop(temperature) / 10)) AS confidence
FROM r GROUP BY city_name
