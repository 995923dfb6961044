WITH f AS (WITH r AS (SELECT * FROM (SELECT id, city_name, datetime, temperature, rainfall, wind_speed, humidity,
         CAST(row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS INTEGER) AS rank
  FROM observations) t WHERE rank <= 5),
m AS (SELECT city_name, avg(temperature) AS t, coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) / count(rainfall) AS r
      FROM r GROUP BY city_name HAVING count(*) >= 5)
SELECT city_name, CAST(DATE '2026-05-01' + CAST(d AS INTEGER) AS DATE) AS date,
       greatest(15, least(40, t + 2 * sin(2 * pi() * d / 30))) AS temperature,
       greatest(0, r) AS rainfall, 0.9 AS confidence, '1.0' AS model_version
FROM m, generate_series(0, 29) g(d)),
m AS (SELECT city_name, avg(temperature) AS avg_temperature, avg(rainfall) AS avg_rainfall FROM f GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_temperature DESC, city_name) AS INTEGER) AS rank,
       city_name, avg_temperature, avg_rainfall
FROM m ORDER BY avg_temperature DESC, city_name LIMIT 5
