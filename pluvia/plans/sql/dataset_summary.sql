SELECT count(DISTINCT city_name) AS cities, count(*) AS row_count,
       min(datetime) AS first_ts, max(datetime) AS last_ts
FROM observations
