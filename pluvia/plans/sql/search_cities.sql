SELECT id, city_name, date FROM forecasts WHERE contains(lower(city_name), 'san')
