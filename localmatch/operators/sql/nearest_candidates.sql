-- The 200 nearest eligible providers within each valid request's radius (haversine).
WITH req AS (
    SELECT request_id, lat, lng, coalesce(radius, 10) AS radius FROM search_requests
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
      AND coalesce(radius, 10) BETWEEN 1 AND 100 AND coalesce("limit", 20) BETWEEN 1 AND 100
      AND coalesce("offset", 0) >= 0
),
prov AS (
    SELECT id, latitude, longitude FROM provider_profiles
    WHERE is_active AND status = 'active' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT r.request_id, p.id AS provider_id, r.radius,
           2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin((radians(p.latitude) - radians(r.lat)) / 2), 2)
               + cos(radians(r.lat)) * cos(radians(p.latitude))
                 * pow(sin((radians(p.longitude) - radians(r.lng)) / 2), 2)))) AS distance_km
    FROM req r, prov p
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, provider_id) AS position
    FROM pairs WHERE distance_km <= radius
)
SELECT request_id, provider_id, distance_km, CAST(position AS INTEGER) AS position
FROM ranked WHERE position <= 200
