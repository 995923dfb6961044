SELECT created_at, count(*) AS row_count, count(DISTINCT city_name) AS cities,
       min(date) AS first_date, max(date) AS last_date,
       coalesce(list_sort(list_distinct(list(model_version) FILTER (WHERE model_version IS NOT NULL))), []::VARCHAR[]) AS versions
FROM forecasts GROUP BY created_at
