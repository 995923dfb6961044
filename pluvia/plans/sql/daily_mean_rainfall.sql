SELECT date, avg(rainfall) AS avg_rainfall FROM forecasts GROUP BY date
