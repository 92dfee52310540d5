-- Eligible providers within 10 km of the centre of each searched cell, by requested category.
WITH req AS (
    SELECT CASE WHEN lat = 90 THEN 899 ELSE floor(lat * 10) END::INT AS cell_lat,
           CASE WHEN lng = 180 THEN -1800 ELSE floor(lng * 10) END::INT AS cell_lng,
           nullif(category, '') AS category
    FROM search_requests
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
      AND coalesce(radius, 10) BETWEEN 1 AND 100 AND coalesce("limit", 20) BETWEEN 1 AND 100
      AND coalesce("offset", 0) >= 0
),
asked AS (SELECT cell_lat, cell_lng, category, count(*) AS requests FROM req GROUP BY ALL),
prov AS (
    SELECT category, latitude, longitude FROM provider_profiles
    WHERE is_active AND status = 'active' AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT cell_lat, cell_lng, a.category, requests, count(p.latitude) AS providers
FROM asked a LEFT JOIN prov p ON (a.category IS NULL OR a.category = p.category)
 AND 6371.0 * acos(greatest(-1.0, least(1.0,
     sin(radians((cell_lat + 0.5) / 10)) * sin(radians(latitude))
     + cos(radians((cell_lat + 0.5) / 10)) * cos(radians(latitude))
       * cos(radians(longitude) - radians((cell_lng + 0.5) / 10))))) <= 10
GROUP BY ALL
