SELECT row_number() OVER (ORDER BY date, icu_sort_key(city_name, 'und'), id) AS position,
       id, date, city_name
FROM forecasts
