WITH m AS (SELECT city_name, avg(temperature) AS t, avg(rainfall) AS r FROM forecasts GROUP BY 1),
a AS (SELECT 'temperature' AS measure, CAST(row_number() OVER (ORDER BY t DESC, city_name) AS INTEGER) AS rank,
             city_name, t AS value FROM m
      UNION ALL
      SELECT 'rainfall', CAST(row_number() OVER (ORDER BY r DESC, city_name) AS INTEGER), city_name, r FROM m)
SELECT * FROM a WHERE rank <= 5
