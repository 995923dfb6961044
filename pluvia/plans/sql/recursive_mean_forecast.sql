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
FROM steps WHERE d >= 1
