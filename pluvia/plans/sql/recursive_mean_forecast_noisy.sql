WITH RECURSIVE ranked AS (
  SELECT city_name, datetime, id, temperature,
         CASE WHEN lower(CAST(rainfall AS VARCHAR)) LIKE '%nan' THEN 0 ELSE rainfall END AS rainfall,
         row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS rank
  FROM observations),
u AS (SELECT city_name, step, arg_min(u1, id) AS u1, arg_min(u2, id) AS u2 FROM forecast_draws GROUP BY city_name, step),
steps(city_name, d, qt, qr, c) AS (
  SELECT city_name, 0, list(temperature ORDER BY datetime, id), list(rainfall ORDER BY datetime, id), CAST(NULL AS DOUBLE)
  FROM ranked WHERE rank <= 5 GROUP BY city_name HAVING count(*) = 5
  UNION ALL
  SELECT s.city_name, d + 1,
         list_append(qt[2:], greatest(15, least(40, list_avg(qt) + 2 * sin(2 * pi() * 20629 / 365.25) + 3 * (coalesce(u1, 0.5) - 0.5)))),
         list_append(qr[2:], greatest(0, list_avg(qr) * (1 + 0.5 * coalesce(u2, 0)))),
         greatest(0.6, least(0.95, 1 - list_stddev_pop(qt) / 10))
  FROM steps s LEFT JOIN u ON u.city_name = s.city_name AND u.step = d WHERE d < 30)
SELECT city_name, CAST(DATE '2026-05-01' + CAST(d - 1 AS INTEGER) AS DATE) AS date,
       qt[5] AS temperature, qr[5] AS rainfall, c AS confidence, '1.0' AS model_version
FROM steps WHERE d >= 1
