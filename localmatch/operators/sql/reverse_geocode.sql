-- The nearest gazetteer row within 1 km of each valid request point rounded to 4 decimals.
WITH req AS (
    SELECT request_id,
           floor(lat * 10000 + 0.5 + 1e-9) / 10000 AS plat,
           floor(lng * 10000 + 0.5 + 1e-9) / 10000 AS plng
    FROM search_requests
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
      AND coalesce(radius, 10) BETWEEN 1 AND 100 AND coalesce("limit", 20) BETWEEN 1 AND 100
      AND coalesce("offset", 0) >= 0
),
d AS (
    SELECT r.request_id, g.address, g.country,
           2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin((radians(g.lat) - radians(r.plat)) / 2), 2)
               + cos(radians(r.plat)) * cos(radians(g.lat))
                 * pow(sin((radians(g.lng) - radians(r.plng)) / 2), 2)))) AS distance_km
    FROM req r, gazetteer g
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY distance_km, address NULLS LAST, country NULLS LAST) AS rn
    FROM d WHERE distance_km <= 1
)
SELECT r.request_id, b.request_id IS NOT NULL AS success, b.address, b.country, b.distance_km
FROM req r LEFT JOIN best b ON b.request_id = r.request_id AND b.rn = 1
