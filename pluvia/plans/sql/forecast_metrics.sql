SELECT avg(coalesce(confidence, 0)) AS confidence, 100 * avg(coalesce(confidence, 0)) AS accuracy,
       avg(temperature) AS avg_temperature, sum(rainfall) AS total_rainfall FROM forecasts
