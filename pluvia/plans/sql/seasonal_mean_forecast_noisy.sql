WITH r AS (
  SELECT city_name, temperature, CASE WHEN lower(CAST(rainfall AS VARCHAR)) LIKE '%nan' THEN 0 ELSE rainfall END AS rainfall,
         row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS rank
  FROM observations),
m AS (SELECT city_name, avg(temperature) AS t, avg(rainfall) AS r FROM r WHERE rank <= 5 GROUP BY city_name HAVING count(*) = 5),
u AS (SELECT city_name, step, arg_min(u1, id) AS u1, arg_min(u2, id) AS u2 FROM forecast_draws GROUP BY city_name, step),
e AS (
  SELECT m.*, CAST(d AS INTEGER) AS d, 3 * (coalesce(u1, 0.5) - 0.5) AS e, coalesce(u2, 0) AS u2
  FROM m CROSS JOIN generate_series(0, 29) g(d) LEFT JOIN u ON u.city_name = m.city_name AND u.step = d)
SELECT city_name, CAST(DATE '2026-05-01' + d AS DATE) AS date,
       greatest(15, least(40, t + 2 * sin(2 * pi() * d / 30) + e)) AS temperature,
       greatest(0, r + 0.5 * u2 * r) AS rainfall, greatest(0.7, least(0.95, 0.9 - e / 10)) AS confidence, '1.0' AS model_version
FROM e
