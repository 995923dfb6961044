WITH k AS (SELECT source_file, city_name, datetime, temperature, coalesce(rainfall, 0) AS rainfall, wind_speed,
         wind_gust, humidity, pressure, visibility, clouds_all
  FROM (SELECT source_file, trim(replace(city_name, '"', '')) AS city_name, CAST(CASE WHEN regexp_full_match(trim(replace(datetime, '"', '')), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(replace(datetime, '"', '')), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(replace(datetime, '"', '')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(trim(replace(datetime, '"', '')), 1, 19), '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(trim(replace(datetime, '"', '')), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trim(replace(datetime, '"', '')), '%m/%d/%Y %H:%M') END AS TIMESTAMP) AS datetime,
         TRY_CAST(nullif(regexp_extract(trim(replace(main_temp, '"', '')), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS temperature, TRY_CAST(nullif(regexp_extract(trim(replace(rain_1h, '"', '')), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS rainfall, TRY_CAST(nullif(regexp_extract(trim(replace(wind_speed, '"', '')), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS wind_speed,
         TRY_CAST(nullif(regexp_extract(trim(replace(wind_gust, '"', '')), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS wind_gust, TRY_CAST(nullif(regexp_extract(trim(replace(main_humidity, '"', '')), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS humidity, TRY_CAST(nullif(regexp_extract(trim(replace(main_pressure, '"', '')), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS pressure,
         TRY_CAST(nullif(regexp_extract(trim(replace(visibility, '"', '')), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS visibility, TRY_CAST(nullif(regexp_extract(trim(replace(clouds_all, '"', '')), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS clouds_all
  FROM raw_readings) b WHERE city_name IS NOT NULL AND city_name <> '' AND datetime IS NOT NULL)
SELECT source_file, city_name, datetime, temperature, rainfall, wind_speed,
       coalesce(wind_gust, (SELECT median(wind_gust) FROM k)) AS wind_gust, humidity, pressure,
       coalesce(visibility, (SELECT median(visibility) FROM k)) AS visibility, clouds_all,
       CAST(hour(datetime) AS INTEGER) AS hour, CAST(day(datetime) AS INTEGER) AS day,
       CAST(month(datetime) AS INTEGER) AS month, CAST(dayofyear(datetime) AS INTEGER) AS day_of_year
FROM k
