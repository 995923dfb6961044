WITH s AS (
  SELECT count(*) AS n, count(DISTINCT city_name) AS c,
         epoch_us(max(datetime)) - epoch_us(min(datetime)) AS span_us
  FROM observations)
SELECT 'No valid weather data found' AS message FROM s WHERE n = 0
UNION ALL
SELECT 'At least 2 cities required for meaningful analysis' FROM s WHERE n > 0 AND c < 2
UNION ALL
SELECT 'At least 7 days of data required for forecast generation' FROM s
WHERE n > 0 AND span_us < 7 * 24 * 3600 * 1000000::BIGINT
