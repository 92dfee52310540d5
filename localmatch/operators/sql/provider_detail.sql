-- Details and haversine distance of providers that searching users have messaged.
WITH lookups AS (
    SELECT DISTINCT r.request_id, m.receiver_id AS provider_id, r.lat, r.lng
    FROM search_requests r JOIN messages m ON m.sender_id = r.user_id
    WHERE r.lat IS NOT NULL AND r.lng IS NOT NULL AND r.user_id IS NOT NULL AND m.receiver_id IS NOT NULL
),
prov AS (
    SELECT *,
           CASE WHEN certificates IS NULL OR NOT json_valid(certificates) THEN false
                WHEN json_type(certificates) = 'ARRAY' THEN json_array_length(certificates) > 0
                WHEN json_type(certificates) = 'OBJECT' THEN len(json_keys(certificates)) > 0
                WHEN json_type(certificates) = 'VARCHAR' THEN length(json_extract_string(certificates, '$')) > 0
                WHEN json_type(certificates) = 'BOOLEAN' THEN json_extract_string(certificates, '$') = 'true'
                WHEN json_type(certificates) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(certificates AS DOUBLE) <> 0
                ELSE false END AS truthy
    FROM provider_profiles WHERE is_active
)
SELECT l.request_id, l.provider_id, p.id IS NOT NULL AS found, p.business_name, p.category,
       p.latitude, p.longitude, p.is_approved,
       CAST(CASE WHEN p.id IS NOT NULL THEN coalesce(p.employee_count, 0) END AS INTEGER) AS employee_count,
       CASE WHEN p.id IS NOT NULL THEN p.truthy END AS has_certificates,
       CASE WHEN p.latitude IS NOT NULL AND p.longitude IS NOT NULL THEN
           2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin((radians(p.latitude) - radians(l.lat)) / 2), 2)
               + cos(radians(l.lat)) * cos(radians(p.latitude))
                 * pow(sin((radians(p.longitude) - radians(l.lng)) / 2), 2))))
       END AS distance_km
FROM lookups l LEFT JOIN prov p ON p.id = l.provider_id
