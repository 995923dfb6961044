WITH history AS (SELECT * FROM observations WHERE datetime < DATE '2026-04-01'),
daily AS (
  SELECT city_name, CAST(datetime AS DATE) AS date, avg(temperature) AS temperature
  FROM observations WHERE datetime < DATE '2026-05-01' GROUP BY 1, 2),
baseline_now AS (
  SELECT c.city_name, CAST(DATE '2026-05-01' + CAST(d AS INTEGER) AS DATE) AS date,
         greatest(15, least(40, coalesce(n.base_temp, 28))) AS temperature,
         coalesce(n.base_rain, 4) / 2 AS rainfall, 0.85 AS confidence, 'v1.0' AS model_version
  FROM (SELECT DISTINCT city_name FROM observations) c LEFT JOIN city_normals n ON n.city_name = c.city_name,
       generate_series(0, 29) g(d)),
recursive_now AS (
  WITH RECURSIVE ranked AS (
    SELECT city_name, datetime, id, temperature,
           CASE WHEN lower(CAST(rainfall AS VARCHAR)) LIKE '%nan' THEN 0 ELSE rainfall END AS rainfall,
           row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS rank
    FROM observations),
  seed AS (
    SELECT city_name,
           list(temperature ORDER BY datetime, id) AS qt,
           list(rainfall ORDER BY datetime, id) AS qr
    FROM ranked WHERE rank <= 5
    GROUP BY city_name HAVING count(*) >= 5),
  steps(city_name, d, qt, qr, t, r, c) AS (
    SELECT city_name, 0, qt, qr, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM seed
    UNION ALL
    SELECT city_name, d + 1,
           list_append(qt[2:], greatest(15, least(40, list_avg(qt)))),
           list_append(qr[2:], greatest(0, list_avg(qr))),
           greatest(15, least(40, list_avg(qt))),
           greatest(0, list_avg(qr)),
           greatest(0.6, least(0.95, 1 - sqrt(list_avg(list_transform(qt, lambda x: (x - list_avg(qt)) * (x - list_avg(qt))))) / 10))
    FROM steps WHERE d < 30)
  SELECT city_name, CAST(DATE '2026-05-01' + CAST(d - 1 AS INTEGER) AS DATE) AS date,
         t AS temperature, r AS rainfall, c AS confidence, '1.0' AS model_version
  FROM steps WHERE d >= 1),
seasonal_now AS (
  WITH r AS (SELECT * FROM (SELECT id, city_name, datetime, temperature, rainfall, wind_speed, humidity,
           CAST(row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS INTEGER) AS rank
    FROM observations) t WHERE rank <= 5),
  m AS (SELECT city_name, avg(temperature) AS t, coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) / count(rainfall) AS r
        FROM r GROUP BY city_name HAVING count(*) >= 5)
  SELECT city_name, CAST(DATE '2026-05-01' + CAST(d AS INTEGER) AS DATE) AS date,
         greatest(15, least(40, t + 2 * sin(2 * pi() * d / 30))) AS temperature,
         greatest(0, r) AS rainfall, 0.9 AS confidence, '1.0' AS model_version
  FROM m, generate_series(0, 29) g(d)),
baseline_then AS (
  SELECT c.city_name, CAST(DATE '2026-04-01' + CAST(d AS INTEGER) AS DATE) AS date,
         greatest(15, least(40, coalesce(n.base_temp, 28))) AS temperature,
         coalesce(n.base_rain, 4) / 2 AS rainfall, 0.85 AS confidence, 'v1.0' AS model_version
  FROM (SELECT DISTINCT city_name FROM history) c LEFT JOIN city_normals n ON n.city_name = c.city_name,
       generate_series(0, 29) g(d)),
recursive_then AS (
  WITH RECURSIVE ranked AS (
    SELECT city_name, datetime, id, temperature,
           CASE WHEN lower(CAST(rainfall AS VARCHAR)) LIKE '%nan' THEN 0 ELSE rainfall END AS rainfall,
           row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS rank
    FROM history),
  seed AS (
    SELECT city_name,
           list(temperature ORDER BY datetime, id) AS qt,
           list(rainfall ORDER BY datetime, id) AS qr
    FROM ranked WHERE rank <= 5
    GROUP BY city_name HAVING count(*) >= 5),
  steps(city_name, d, qt, qr, t, r, c) AS (
    SELECT city_name, 0, qt, qr, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM seed
    UNION ALL
    SELECT city_name, d + 1,
           list_append(qt[2:], greatest(15, least(40, list_avg(qt)))),
           list_append(qr[2:], greatest(0, list_avg(qr))),
           greatest(15, least(40, list_avg(qt))),
           greatest(0, list_avg(qr)),
           greatest(0.6, least(0.95, 1 - sqrt(list_avg(list_transform(qt, lambda x: (x - list_avg(qt)) * (x - list_avg(qt))))) / 10))
    FROM steps WHERE d < 30)
  SELECT city_name, CAST(DATE '2026-04-01' + CAST(d - 1 AS INTEGER) AS DATE) AS date,
         t AS temperature, r AS rainfall, c AS confidence, '1.0' AS model_version
  FROM steps WHERE d >= 1),
seasonal_then AS (
  WITH r AS (SELECT * FROM (SELECT id, city_name, datetime, temperature, rainfall, wind_speed, humidity,
           CAST(row_number() OVER (PARTITION BY city_name ORDER BY datetime DESC, id DESC) AS INTEGER) AS rank
    FROM history) t WHERE rank <= 5),
  m AS (SELECT city_name, avg(temperature) AS t, coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) / count(rainfall) AS r
        FROM r GROUP BY city_name HAVING count(*) >= 5)
  SELECT city_name, CAST(DATE '2026-04-01' + CAST(d AS INTEGER) AS DATE) AS date,
         greatest(15, least(40, t + 2 * sin(2 * pi() * d / 30))) AS temperature,
         greatest(0, r) AS rainfall, 0.9 AS confidence, '1.0' AS model_version
  FROM m, generate_series(0, 29) g(d)),
scores AS (
  SELECT city_name, forecaster, round(avg(abs(t.temperature - d.temperature)), 6) AS error
  FROM (SELECT 'baseline' AS forecaster, * FROM baseline_then
  UNION ALL SELECT 'recursive' AS forecaster, * FROM recursive_then
  UNION ALL SELECT 'seasonal' AS forecaster, * FROM seasonal_then) t JOIN daily d USING (city_name, date)
  GROUP BY city_name, forecaster HAVING error IS NOT NULL),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY error, forecaster) = 1)
SELECT n.city_name, n.date, n.forecaster, b.error AS held_out_error, n.temperature, n.rainfall, n.confidence, n.model_version
FROM (SELECT 'baseline' AS forecaster, * FROM baseline_now
  UNION ALL SELECT 'recursive' AS forecaster, * FROM recursive_now
  UNION ALL SELECT 'seasonal' AS forecaster, * FROM seasonal_now) n LEFT JOIN best b ON b.city_name = n.city_name
WHERE n.forecaster = coalesce(b.forecaster, 'baseline')
