SELECT c.city_name, CAST(DATE '2026-05-01' + CAST(d AS INTEGER) AS DATE) AS date,
       greatest(15, least(40, coalesce(n.base_temp, 28))) AS temperature,
       coalesce(n.base_rain, 4) / 2 AS rainfall, 0.85 AS confidence, 'v1.0' AS model_version
FROM (SELECT DISTINCT city_name FROM observations) c LEFT JOIN city_normals n ON n.city_name = c.city_name,
     generate_series(0, 29) g(d)
