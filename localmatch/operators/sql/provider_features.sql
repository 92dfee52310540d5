-- Feature snapshot of active providers over all their services.
WITH b AS (
    SELECT service_id, count(id) AS n, count_if(status = 'completed') AS done,
           sum(seeker_rating) AS rs, count(seeker_rating) AS rn
    FROM service_requests WHERE service_id IS NOT NULL GROUP BY service_id
),
s AS (
    SELECT sv.provider_id, count(sv.id) AS total_services, coalesce(sum(b.done), 0) AS done,
           sum(b.rs) AS rs, coalesce(sum(b.rn), 0) AS rn
    FROM services sv LEFT JOIN b ON b.service_id = sv.id
    WHERE sv.provider_id IS NOT NULL
    GROUP BY sv.provider_id
)
SELECT p.id AS provider_id, p.user_id, p.category, p.latitude, p.longitude,
       CAST(coalesce(p.employee_count, 0) AS INTEGER) AS employee_count,
       CASE WHEN p.is_approved THEN 1 ELSE 0 END AS is_approved,
       CASE WHEN p.certificates IS NOT NULL AND json_valid(p.certificates)
                 AND json_type(p.certificates) = 'ARRAY' AND json_array_length(p.certificates) > 0
            THEN 1 ELSE 0 END AS has_certificates,
       CASE WHEN s.rn > 0 THEN s.rs / s.rn ELSE 0.0 END AS avg_rating,
       CAST(coalesce(s.total_services, 0) AS BIGINT) AS total_services,
       CAST(coalesce(s.done, 0) AS BIGINT) AS total_completed_requests
FROM provider_profiles p LEFT JOIN s ON s.provider_id = p.id
WHERE p.is_active AND p.status = 'active'
