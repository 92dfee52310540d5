-- Hybrid candidates (200 nearest within radius) with approval and mean rating of the feature snapshot.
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
near AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, provider_id) AS pos
        FROM pairs WHERE distance_km <= radius
    ) WHERE pos <= 200
),
b AS (
    SELECT service_id, sum(seeker_rating) AS rs, count(seeker_rating) AS rn
    FROM service_requests WHERE service_id IS NOT NULL GROUP BY service_id
),
s AS (
    SELECT sv.provider_id, sum(b.rs) AS rs, coalesce(sum(b.rn), 0) AS rn
    FROM services sv LEFT JOIN b ON b.service_id = sv.id WHERE sv.provider_id IS NOT NULL
    GROUP BY sv.provider_id
),
feat AS (
    SELECT p.id AS provider_id, CASE WHEN p.is_approved THEN 1 ELSE 0 END AS is_approved,
           CASE WHEN s.rn > 0 THEN s.rs / s.rn ELSE 0.0 END AS avg_rating
    FROM provider_profiles p LEFT JOIN s ON s.provider_id = p.id
    WHERE p.is_active AND p.status = 'active'
)
SELECT n.request_id, n.provider_id, n.distance_km, f.is_approved, f.avg_rating
FROM near n LEFT JOIN feat f ON f.provider_id = n.provider_id
