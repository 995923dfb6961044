WITH spelled AS (
  SELECT city_name, count(*) AS n,
         lower(regexp_replace(city_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS key
  FROM observations GROUP BY city_name),
best AS (SELECT city_name, first_value(city_name) OVER (PARTITION BY key ORDER BY n DESC, city_name) AS spelling FROM spelled)
SELECT min(id) AS id, spelling AS city_name, datetime, temperature, rainfall, wind_speed, humidity, pressure, visibility, clouds_all
FROM observations JOIN best USING (city_name)
GROUP BY spelling, datetime, temperature, rainfall, wind_speed, humidity, pressure, visibility, clouds_all
