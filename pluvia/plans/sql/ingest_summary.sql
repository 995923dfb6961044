WITH files AS (
  SELECT upload_id, file_name, string_split_regex(content, '\r?\n') AS lines FROM csv_uploads),
parts AS (
  SELECT upload_id, file_name,
         list_transform(string_split(regexp_replace(lines[1], '^\x{FEFF}', ''), ','),
                        lambda h: trim(replace(h, '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS header,
         list_filter(lines[2:], lambda l: trim(l) <> '') AS data
  FROM files),
exploded AS (
  SELECT upload_id, file_name, header, unnest(data) AS raw_line, unnest(generate_series(1, len(data))) AS line
  FROM parts WHERE len(data) > 0),
split AS (
  SELECT *, regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields FROM exploded),
bound AS (
  SELECT upload_id, file_name, CAST(line AS BIGINT) AS line,
         coalesce(CASE WHEN list_position(header, 'city_name') > 0 THEN trim(replace(fields[list_position(header, 'city_name')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_city_name,
         coalesce(CASE WHEN list_position(header, 'datetime') > 0 THEN trim(replace(fields[list_position(header, 'datetime')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_datetime,
         coalesce(CASE WHEN list_position(header, 'main.temp') > 0 THEN trim(replace(fields[list_position(header, 'main.temp')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_temperature,
         coalesce(CASE WHEN list_position(header, 'rain.1h') > 0 THEN trim(replace(fields[list_position(header, 'rain.1h')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_rainfall,
         coalesce(CASE WHEN list_position(header, 'wind.speed') > 0 THEN trim(replace(fields[list_position(header, 'wind.speed')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_wind_speed,
         coalesce(CASE WHEN list_position(header, 'main.humidity') > 0 THEN trim(replace(fields[list_position(header, 'main.humidity')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_humidity,
         coalesce(CASE WHEN list_position(header, 'main.pressure') > 0 THEN trim(replace(fields[list_position(header, 'main.pressure')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_pressure,
         coalesce(CASE WHEN list_position(header, 'visibility') > 0 THEN trim(replace(fields[list_position(header, 'visibility')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_visibility,
         coalesce(CASE WHEN list_position(header, 'clouds.all') > 0 THEN trim(replace(fields[list_position(header, 'clouds.all')], '"', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '') AS f_clouds_all
  FROM split),
typed AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(f_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f_datetime, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(f_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN try_strptime(substr(f_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - (CASE WHEN substr(f_datetime, 20, 1) = 'Z' THEN 0 ELSE (CASE WHEN substr(f_datetime, 20, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(f_datetime, 21, 2) AS INTEGER) * 60 + CAST(substr(f_datetime, 24, 2) AS INTEGER)) END) * INTERVAL 1 MINUTE WHEN regexp_full_match(f_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(f_datetime, '%m/%d/%Y %H:%M') END AS TIMESTAMP) AS dt,
         TRY_CAST(nullif(regexp_extract(f_temperature, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS m_temperature, TRY_CAST(nullif(regexp_extract(f_rainfall, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS m_rainfall,
         TRY_CAST(nullif(regexp_extract(f_wind_speed, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS m_wind_speed, TRY_CAST(nullif(regexp_extract(f_humidity, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS m_humidity, TRY_CAST(nullif(regexp_extract(f_pressure, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS m_pressure, TRY_CAST(nullif(regexp_extract(f_visibility, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS m_visibility, TRY_CAST(nullif(regexp_extract(f_clouds_all, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS m_clouds_all
  FROM bound),
checked AS (SELECT *, CASE WHEN f_city_name = '' OR f_datetime = '' OR f_temperature = '' THEN 'Missing required fields'
            WHEN m_temperature IS NULL THEN 'Invalid temperature value'
            WHEN dt IS NULL THEN 'Invalid datetime format' END AS reason FROM typed),
agg AS (SELECT upload_id, count(*) AS total_rows, count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
               list_sort(list_distinct(list(f_city_name) FILTER (WHERE reason IS NULL))) AS cities
        FROM checked GROUP BY upload_id)
SELECT u.upload_id, u.file_name, coalesce(a.total_rows, 0) AS total_rows, coalesce(a.valid_rows, 0) AS valid_rows,
       coalesce(len(a.cities), 0) AS city_count, coalesce(a.cities, []::VARCHAR[]) AS cities
FROM csv_uploads u LEFT JOIN agg a ON a.upload_id = u.upload_id
