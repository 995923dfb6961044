WITH f AS (SELECT * FROM forecasts WHERE contains(lower(city_name), 'la')),
n AS (SELECT count(*) AS total_rows FROM f),
o AS (SELECT row_number() OVER (ORDER BY date, icu_sort_key(city_name, 'und'), id) AS position, * FROM f)
SELECT position, id, city_name, date, temperature, rainfall, confidence,
       total_rows, CAST(ceil(total_rows / 10) AS BIGINT) AS total_pages
FROM o, n
WHERE position BETWEEN 21 AND 30
