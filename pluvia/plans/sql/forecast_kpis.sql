SELECT (SELECT count(DISTINCT city_name) FROM observations) AS cities,
       coalesce((SELECT accuracy FROM model_runs ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 1), 0) AS accuracy,
       coalesce((SELECT avg(temperature) FROM forecasts), 0) AS avg_temperature,
       coalesce((SELECT sum(rainfall) FROM forecasts), 0) AS total_rainfall
