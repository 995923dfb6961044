WITH readings AS (
  WITH spelled AS (
    SELECT city_name, count(*) AS n,
           lower(regexp_replace(city_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS key
    FROM observations GROUP BY city_name),
  best AS (SELECT city_name, first_value(city_name) OVER (PARTITION BY key ORDER BY n DESC, city_name) AS spelling FROM spelled)
  SELECT min(id) AS id, spelling AS city_name, datetime, temperature, rainfall, wind_speed, humidity, pressure, visibility, clouds_all
  FROM observations JOIN best USING (city_name)
  GROUP BY spelling, datetime, temperature, rainfall, wind_speed, humidity, pressure, visibility, clouds_all),
daily AS (
  SELECT city_name, CAST(datetime AS DATE) AS date, avg(temperature) AS temperature,
         coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) AS rainfall,
         avg(wind_speed) AS wind_speed, avg(clouds_all) AS clouds_all,
         avg(coalesce(visibility, (SELECT median(visibility) FROM readings))) AS visibility
  FROM readings WHERE datetime >= DATE '2026-03-01' AND datetime < DATE '2026-05-01' GROUP BY 1, 2),
days AS (
  SELECT city_name, CAST(DATE '2026-03-01' + CAST(d AS INTEGER) AS DATE) AS date
  FROM (SELECT DISTINCT city_name FROM daily), generate_series(0, 60) g(d)),
known AS (
  SELECT city_name, measure, date, value
  FROM (UNPIVOT daily ON temperature, rainfall, wind_speed, clouds_all, visibility INTO NAME measure VALUE value)),
cells AS (
  SELECT d.city_name, d.date, m.measure,
         (SELECT max(date) FROM known k WHERE k.city_name = d.city_name AND k.measure = m.measure AND k.date <= d.date) AS before,
         (SELECT min(date) FROM known k WHERE k.city_name = d.city_name AND k.measure = m.measure AND k.date >= d.date) AS after
  FROM days d, (SELECT unnest(['temperature', 'rainfall', 'wind_speed', 'clouds_all', 'visibility']) AS measure) m),
filled AS (
  SELECT c.city_name, c.date, c.measure,
         CASE WHEN before < after THEN b.value + (a.value - b.value) * date_diff('day', before, c.date) / date_diff('day', before, after)
              ELSE coalesce(b.value, a.value) END AS value
  FROM cells c
  LEFT JOIN known b ON b.city_name = c.city_name AND b.measure = c.measure AND b.date = before
  LEFT JOIN known a ON a.city_name = c.city_name AND a.measure = c.measure AND a.date = after)
SELECT f.city_name, f.date, bool_or(d.date IS NOT NULL) AS observed,
       max(value) FILTER (WHERE measure = 'temperature') AS temperature, max(value) FILTER (WHERE measure = 'rainfall') AS rainfall,
       max(value) FILTER (WHERE measure = 'wind_speed') AS wind_speed, max(value) FILTER (WHERE measure = 'clouds_all') AS clouds_all,
       max(value) FILTER (WHERE measure = 'visibility') AS visibility
FROM filled f LEFT JOIN daily d ON d.city_name = f.city_name AND d.date = f.date
GROUP BY f.city_name, f.date
