-- Every provider's name, category, distinct service count and mean booking rating.
WITH s AS (
    SELECT sv.provider_id, count(DISTINCT sv.id) AS service_count, avg(r.seeker_rating) AS avg_rating
    FROM services sv LEFT JOIN service_requests r ON r.service_id = sv.id
    WHERE sv.provider_id IS NOT NULL
    GROUP BY sv.provider_id
)
SELECT p.id AS provider_id, p.business_name, p.category,
       CAST(coalesce(s.service_count, 0) AS BIGINT) AS service_count, s.avg_rating
FROM provider_profiles p LEFT JOIN s ON s.provider_id = p.id
