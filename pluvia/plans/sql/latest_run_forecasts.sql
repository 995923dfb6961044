SELECT * FROM forecasts WHERE created_at = (SELECT max(created_at) FROM forecasts)
