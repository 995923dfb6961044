SELECT DISTINCT city_name FROM observations
