WITH m AS (SELECT DISTINCT f.city_name, c.lat, c.lon FROM forecasts f JOIN city_coords c ON c.city_name = f.city_name),
b AS (SELECT min(lat) AS la0, max(lat) AS la1, min(lon) AS lo0, max(lon) AS lo1, count(*) AS n FROM m)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, la0 + i * (la1 - la0) / 99 AS lat, lo0 + j * (lo1 - lo0) / 99 AS lon
FROM b, generate_series(0, 99) gi(i), generate_series(0, 99) gj(j) WHERE n > 0
