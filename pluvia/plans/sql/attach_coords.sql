SELECT o.city_name, coalesce(c.lat, 0) AS lat, coalesce(c.lon, 0) AS lon, c.lat IS NOT NULL AS has_coords
FROM (SELECT DISTINCT city_name FROM observations) o LEFT JOIN city_coords c ON c.city_name = o.city_name
