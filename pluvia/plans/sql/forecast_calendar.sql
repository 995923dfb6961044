SELECT city_name, CAST(s AS INTEGER) AS step, CAST(DATE '2026-05-01' + CAST(s AS INTEGER) AS DATE) AS date
FROM (SELECT DISTINCT city_name FROM observations) c, generate_series(0, 29) g(s)
