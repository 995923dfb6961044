SELECT id, strftime(date, '%b %-d, %Y') AS date_label,
       CASE WHEN temperature IS NULL THEN NULL WHEN temperature * 4 = floor(temperature * 4) THEN printf('%.1f', round(temperature, 1)) ELSE printf('%.1f', temperature) END || '°C' AS temperature_text,
       CASE WHEN rainfall IS NULL THEN NULL WHEN rainfall * 4 = floor(rainfall * 4) THEN printf('%.1f', round(rainfall, 1)) ELSE printf('%.1f', rainfall) END || 'mm' AS rainfall_text,
       CASE WHEN (confidence * 100) IS NULL THEN NULL WHEN (confidence * 100) * 2 = floor((confidence * 100) * 2) THEN printf('%.0f', round((confidence * 100), 0)) ELSE printf('%.0f', (confidence * 100)) END || '%' AS confidence_text
FROM forecasts
