WITH d AS (SELECT city_name, CAST(datetime AS DATE) AS date, avg(temperature) AS temperature,
         coalesce(sum(rainfall) FILTER (WHERE lower(CAST(rainfall AS VARCHAR)) NOT LIKE '%nan'), 0) AS rainfall,
         avg(wind_speed) AS wind_speed, avg(clouds_all) AS clouds_all, avg(visibility) AS visibility
  FROM (SELECT * FROM observations) o WHERE city_name IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
h AS (SELECT city_name, min(date) AS history_start, max(date) AS history_end FROM d GROUP BY 1),
f AS (SELECT city_name, min(date) AS forecast_start, max(date) AS forecast_end, count(*) AS forecast_rows
      FROM forecasts GROUP BY 1)
SELECT coalesce(h.city_name, f.city_name) AS city_name,
       'report_' || replace(lower(coalesce(h.city_name, f.city_name)), ' ', '_') AS slug,
       h.history_start, h.history_end, f.forecast_start, f.forecast_end, coalesce(f.forecast_rows, 0) AS forecast_rows
FROM h FULL OUTER JOIN f ON h.city_name = f.city_name
