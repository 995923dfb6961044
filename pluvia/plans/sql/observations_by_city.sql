SELECT * FROM observations WHERE city_name = 'Malinawon City'
