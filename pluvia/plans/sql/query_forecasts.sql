SELECT id, city_name, date, temperature, rainfall, confidence FROM forecasts
WHERE date BETWEEN DATE '2026-05-10' AND DATE '2026-05-12'
