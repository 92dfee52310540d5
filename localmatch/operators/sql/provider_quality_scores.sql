-- Content-ranking quality per provider: the mean of whichever of five signals are present.
WITH b AS (
    SELECT service_id, count(id) AS n, sum(seeker_rating) AS rs, count(seeker_rating) AS rn
    FROM service_requests WHERE service_id IS NOT NULL GROUP BY service_id
),
s AS (
    SELECT sv.provider_id, count(sv.id) AS sc, coalesce(sum(b.n), 0) AS rc,
           sum(b.rs) AS rs, coalesce(sum(b.rn), 0) AS rn
    FROM services sv LEFT JOIN b ON b.service_id = sv.id
    WHERE sv.is_active AND sv.provider_id IS NOT NULL GROUP BY sv.provider_id
),
base AS (
    SELECT p.id AS provider_id, coalesce(p.employee_count, 0) AS emp, coalesce(p.is_approved, false) AS appr,
           CASE WHEN p.certificates IS NULL OR NOT json_valid(p.certificates) THEN false
                WHEN json_type(p.certificates) = 'ARRAY' THEN json_array_length(p.certificates) > 0
                WHEN json_type(p.certificates) = 'OBJECT' THEN len(json_keys(p.certificates)) > 0
                WHEN json_type(p.certificates) = 'VARCHAR' THEN length(json_extract_string(p.certificates, '$')) > 0
                WHEN json_type(p.certificates) = 'BOOLEAN' THEN json_extract_string(p.certificates, '$') = 'true'
                WHEN json_type(p.certificates) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(p.certificates AS DOUBLE) <> 0
                ELSE false END AS cert,
           coalesce(s.sc, 0) AS service_count, coalesce(s.rc, 0) AS request_count,
           CASE WHEN s.rn > 0 THEN s.rs / s.rn ELSE 0.0 END AS avg_rating
    FROM provider_profiles p LEFT JOIN s ON s.provider_id = p.id
),
sig AS (
    SELECT *,
           CASE WHEN emp > 0 THEN least(emp::DOUBLE / 10, 1.0) END AS s1,
           CASE WHEN appr THEN 1.0::DOUBLE END AS s2,
           CASE WHEN cert THEN 0.8::DOUBLE END AS s3,
           CASE WHEN service_count > 0 THEN least(service_count::DOUBLE / 5, 1.0) END AS s4,
           CASE WHEN request_count > 0 THEN 0.5 * least(request_count::DOUBLE / 20, 1.0) + 0.5 * avg_rating / 5 END AS s5
    FROM base
)
SELECT provider_id, CAST(service_count AS BIGINT) AS service_count,
       CAST(request_count AS BIGINT) AS request_count, avg_rating,
       CAST((s1 IS NOT NULL)::INT + (s2 IS NOT NULL)::INT + (s3 IS NOT NULL)::INT
            + (s4 IS NOT NULL)::INT + (s5 IS NOT NULL)::INT AS INTEGER) AS signal_count,
       CASE WHEN s1 IS NULL AND s2 IS NULL AND s3 IS NULL AND s4 IS NULL AND s5 IS NULL THEN 0.3
            ELSE (coalesce(s1, 0) + coalesce(s2, 0) + coalesce(s3, 0) + coalesce(s4, 0) + coalesce(s5, 0))
                 / ((s1 IS NOT NULL)::INT + (s2 IS NOT NULL)::INT + (s3 IS NOT NULL)::INT
                    + (s4 IS NOT NULL)::INT + (s5 IS NOT NULL)::INT) END AS quality_score
FROM sig
