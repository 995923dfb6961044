SELECT city_name AS "City", strftime(date, '%Y-%m-%d') AS "Date",
       CASE WHEN temperature IS NULL THEN NULL WHEN temperature * 4 = floor(temperature * 4) THEN printf('%.1f', round(temperature, 1)) ELSE printf('%.1f', temperature) END AS "Temperature (°C)",
       CASE WHEN rainfall IS NULL THEN NULL WHEN rainfall * 4 = floor(rainfall * 4) THEN printf('%.1f', round(rainfall, 1)) ELSE printf('%.1f', rainfall) END AS "Rainfall (mm)",
       CASE WHEN (coalesce(confidence, 0) * 100) IS NULL THEN NULL WHEN (coalesce(confidence, 0) * 100) * 2 = floor((coalesce(confidence, 0) * 100) * 2) THEN printf('%.0f', round((coalesce(confidence, 0) * 100), 0)) ELSE printf('%.0f', (coalesce(confidence, 0) * 100)) END || '%' AS "Confidence"
FROM forecasts
