SELECT id, CASE WHEN temperature > 35 THEN 'Hot' WHEN temperature > 30 THEN 'Warm' WHEN temperature > 25 THEN 'Mild' WHEN temperature > 20 THEN 'Cool' ELSE 'Cold' END AS temp_band, CASE WHEN rainfall > 20 THEN 'Heavy' WHEN rainfall > 10 THEN 'Moderate' WHEN rainfall > 5 THEN 'Light' WHEN rainfall > 1 THEN 'Very Light' ELSE 'None' END AS rain_band,
       CASE WHEN confidence IS NULL OR confidence = 0 THEN 'N/A'
            WHEN floor(confidence * 100 + 0.5) >= 90 THEN 'High'
            WHEN floor(confidence * 100 + 0.5) >= 75 THEN 'Medium' ELSE 'Low' END AS badge
FROM forecasts
