-- Content recommendations by brute force over every request-provider pair:
-- the expected ranked pages, written in DuckDB SQL over the stored tables.
WITH req AS (
    SELECT request_id, lat, lng, category AS wanted,
           coalesce(radius, 10) AS radius,
           coalesce("limit", 20) AS lim,
           coalesce("offset", 0) AS off
    FROM search_requests
    WHERE lat IS NOT NULL AND lat BETWEEN -90 AND 90
      AND lng IS NOT NULL AND lng BETWEEN -180 AND 180
      AND coalesce(radius, 10) BETWEEN 1 AND 100
      AND coalesce("limit", 20) BETWEEN 1 AND 100
      AND coalesce("offset", 0) >= 0
),
elig AS (
    SELECT * FROM provider_profiles
    WHERE is_active AND status = 'active' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
svc_stats AS (
    SELECT service_id, count(id) AS bookings, sum(seeker_rating) AS rs, count(seeker_rating) AS rn
    FROM service_requests WHERE service_id IS NOT NULL GROUP BY service_id
),
pstats AS (
    SELECT s.provider_id, count(s.id) AS service_count,
           coalesce(sum(b.bookings), 0) AS request_count,
           sum(b.rs) AS rs, coalesce(sum(b.rn), 0) AS rn
    FROM services s LEFT JOIN svc_stats b ON b.service_id = s.id
    WHERE s.is_active AND s.provider_id IS NOT NULL
    GROUP BY s.provider_id
),
cert AS (
    SELECT id,
           CASE WHEN certificates IS NULL OR NOT json_valid(certificates) THEN false
                WHEN json_type(certificates) = 'ARRAY' THEN json_array_length(certificates) > 0
                WHEN json_type(certificates) = 'OBJECT' THEN len(json_keys(certificates)) > 0
                WHEN json_type(certificates) = 'VARCHAR' THEN length(json_extract_string(certificates, '$')) > 0
                WHEN json_type(certificates) = 'BOOLEAN' THEN json_extract_string(certificates, '$') = 'true'
                WHEN json_type(certificates) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(certificates AS DOUBLE) <> 0
                ELSE false END AS truthy
    FROM elig
),
prov AS (
    SELECT e.id AS provider_id, e.business_name, e.category, e.latitude, e.longitude, e.is_approved,
           coalesce(e.employee_count, 0) AS emp, c.truthy,
           coalesce(p.service_count, 0) AS service_count,
           coalesce(p.request_count, 0) AS request_count,
           CASE WHEN p.rn > 0 THEN p.rs / p.rn ELSE 0.0 END AS avg_rating
    FROM elig e JOIN cert c ON c.id = e.id LEFT JOIN pstats p ON p.provider_id = e.id
),
sig AS (
    SELECT *,
           CASE WHEN emp > 0 THEN least(emp::DOUBLE / 10, 1.0) END AS s1,
           CASE WHEN is_approved THEN 1.0::DOUBLE END AS s2,
           CASE WHEN truthy THEN 0.8::DOUBLE END AS s3,
           CASE WHEN service_count > 0 THEN least(service_count::DOUBLE / 5, 1.0) END AS s4,
           CASE WHEN request_count > 0
                THEN 0.5 * least(request_count::DOUBLE / 20, 1.0) + 0.5 * avg_rating / 5 END AS s5
    FROM prov
),
qual AS (
    SELECT *,
           (s1 IS NOT NULL)::INT + (s2 IS NOT NULL)::INT + (s3 IS NOT NULL)::INT
             + (s4 IS NOT NULL)::INT + (s5 IS NOT NULL)::INT AS n_sig
    FROM sig
),
qual2 AS (
    SELECT *,
           CASE WHEN n_sig > 0
                THEN (coalesce(s1, 0) + coalesce(s2, 0) + coalesce(s3, 0) + coalesce(s4, 0) + coalesce(s5, 0)) / n_sig
                ELSE 0.3 END AS quality_score
    FROM qual
),
edges AS (
    SELECT c.name AS child, p.name AS parent, c.parent_id AS pid
    FROM service_categories c JOIN service_categories p ON c.parent_id = p.id
),
pairs AS (
    SELECT r.request_id, r.wanted, r.radius, r.lim, r.off, q.*,
           6371.0 * acos(greatest(-1.0, least(1.0,
               sin(radians(r.lat)) * sin(radians(q.latitude))
               + cos(radians(r.lat)) * cos(radians(q.latitude))
                 * cos(radians(q.longitude) - radians(r.lng))))) AS distance_km
    FROM req r, qual2 q
),
inrange AS (
    SELECT * FROM pairs WHERE distance_km <= radius
),
scored AS (
    SELECT *,
           greatest(0.0, 1.0 - distance_km / radius) AS d,
           CASE WHEN wanted IS NULL OR wanted = '' THEN 0.5
                WHEN category = wanted THEN 1.0
                WHEN EXISTS (SELECT 1 FROM edges e WHERE e.child = category AND e.parent = wanted) THEN 0.8
                WHEN EXISTS (SELECT 1 FROM edges e WHERE e.child = wanted AND e.parent = category) THEN 0.7
                WHEN EXISTS (SELECT 1 FROM edges e1 JOIN edges e2 ON e1.pid = e2.pid
                             WHERE e1.child = wanted AND e2.child = category) THEN 0.6
                ELSE 0.0 END::DOUBLE AS c
    FROM inrange
),
final AS (
    SELECT *, 0.6 * d + 0.3 * c + 0.1 * quality_score AS f FROM scored
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY floor(f * 1000 + 0.5 + 1e-9) / 1000 DESC, distance_km, provider_id) AS rnk,
           count(*) OVER (PARTITION BY request_id) AS total,
           list_filter([
               CASE WHEN d > 0.7 THEN 'Very close to your location'
                    WHEN d > 0.3 THEN 'Within your search radius' END,
               CASE WHEN c > 0.8 THEN 'Specializes in ' || wanted
                    WHEN c > 0.5 THEN 'Related service category' END,
               CASE WHEN quality_score > 0.7 THEN 'High-quality provider with good ratings'
                    WHEN is_approved THEN 'Verified provider' END
           ], lambda x: x IS NOT NULL) AS rs
    FROM final
)
SELECT request_id,
       CAST(rnk AS INTEGER) AS rank,
       CAST(total AS BIGINT) AS total,
       provider_id, business_name, category,
       floor(distance_km * 100 + 0.5 + 1e-9) / 100 AS distance_km,
       floor(d * 1000 + 0.5 + 1e-9) / 1000 AS distance_score,
       floor(c * 1000 + 0.5 + 1e-9) / 1000 AS category_score,
       floor(quality_score * 1000 + 0.5 + 1e-9) / 1000 AS quality_score,
       floor(f * 1000 + 0.5 + 1e-9) / 1000 AS final_score,
       CASE WHEN len(rs) = 0 THEN 'Available in your area' ELSE rs[1] END AS reason_for_recommendation,
       CASE WHEN len(rs) = 0 THEN ['Available in your area'] ELSE rs END AS all_reasons,
       CAST(service_count AS BIGINT) AS service_count,
       CAST(request_count AS BIGINT) AS request_count,
       CASE WHEN avg_rating <> 0 THEN floor(avg_rating * 100 + 0.5 + 1e-9) / 100 END AS avg_rating,
       'content_based' AS model_used
FROM ranked
WHERE rnk > off AND rnk <= off + lim
