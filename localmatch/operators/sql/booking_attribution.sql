-- Each booking with its seeker's latest valid search in the 30 days before it.
WITH req AS (
    SELECT request_id, user_id, submitted_at, lat, lng, coalesce(radius, 10) AS radius FROM search_requests
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
      AND coalesce(radius, 10) BETWEEN 1 AND 100 AND coalesce("limit", 20) BETWEEN 1 AND 100
      AND coalesce("offset", 0) >= 0
),
found AS (
    SELECT b.id, max(struct_pack(at := r.submitted_at, request_id := r.request_id)).request_id AS request_id
    FROM service_requests b JOIN req r ON r.user_id = b.seeker_id
     AND r.submitted_at <= b.created_at AND r.submitted_at > b.created_at - INTERVAL 30 DAY
    GROUP BY b.id
),
measured AS (
    SELECT b.id AS booking_id, f.request_id, r.radius,
           2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin(radians(p.latitude - r.lat) / 2), 2)
               + cos(radians(r.lat)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - r.lng) / 2), 2)
           ))) AS km,
           p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND r.lat IS NOT NULL AS known
    FROM service_requests b LEFT JOIN found f ON f.id = b.id
    LEFT JOIN req r ON r.request_id = f.request_id LEFT JOIN provider_profiles p ON p.id = b.provider_id
)
SELECT booking_id, request_id, CASE WHEN known THEN km END AS distance_km,
       CASE WHEN known THEN km <= radius END AS within_radius
FROM measured
