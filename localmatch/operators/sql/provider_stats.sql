-- Active-service statistics per provider: services, their bookings, mean rating.
WITH b AS (
    SELECT service_id, count(id) AS n, sum(seeker_rating) AS rs, count(seeker_rating) AS rn
    FROM service_requests WHERE service_id IS NOT NULL GROUP BY service_id
),
s AS (
    SELECT sv.provider_id, count(sv.id) AS service_count, coalesce(sum(b.n), 0) AS request_count,
           sum(b.rs) AS rs, coalesce(sum(b.rn), 0) AS rn
    FROM services sv LEFT JOIN b ON b.service_id = sv.id
    WHERE sv.is_active AND sv.provider_id IS NOT NULL
    GROUP BY sv.provider_id
)
SELECT p.id AS provider_id,
       CAST(coalesce(s.service_count, 0) AS BIGINT) AS service_count,
       CAST(coalesce(s.request_count, 0) AS BIGINT) AS request_count,
       CASE WHEN s.rn > 0 THEN s.rs / s.rn ELSE 0.0 END AS avg_rating
FROM provider_profiles p LEFT JOIN s ON s.provider_id = p.id
