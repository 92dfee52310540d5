-- Hybrid recommendations with stand-in vectors, by brute force over every request-provider pair.
WITH req AS (
    SELECT request_id, lat, lng, category AS wanted, user_id,
           coalesce(radius, 10) AS radius, coalesce("limit", 20) AS lim, coalesce("offset", 0) AS off
    FROM search_requests
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
      AND coalesce(radius, 10) BETWEEN 1 AND 100 AND coalesce("limit", 20) BETWEEN 1 AND 100
      AND coalesce("offset", 0) >= 0
),
prov AS (
    SELECT id, category, latitude, longitude FROM provider_profiles
    WHERE is_active AND status = 'active' AND latitude IS NOT NULL AND longitude IS NOT NULL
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
),
pairs AS (
    SELECT r.*, p.id AS provider_id, p.category,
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
e AS (SELECT count(*) AS n FROM embeddings),
uv AS (
    SELECT u.id AS uid, x.embedding AS v FROM users u CROSS JOIN e
    JOIN embeddings x ON x.vec_id = e.n - 1 - (u.id % e.n) WHERE u.id % 5 <> 4 AND x.embedding IS NOT NULL
),
iv AS (
    SELECT p.id AS pid, x.embedding AS v FROM provider_profiles p CROSS JOIN e
    JOIN embeddings x ON x.vec_id = p.id % e.n WHERE p.id % 7 <> 6 AND x.embedding IS NOT NULL
),
scored AS (
    SELECT n.*, f.is_approved AS appr, f.avg_rating AS rating,
           uv.v IS NOT NULL AS has_user_history,
           uv.v IS NOT NULL AND iv.v IS NOT NULL AS scored_pair,
           CASE WHEN uv.v IS NOT NULL AND iv.v IS NOT NULL
                THEN list_sum(list_transform(list_zip(uv.v, iv.v), lambda z: z[1]::DOUBLE * z[2]::DOUBLE))
                ELSE 0.3 END AS cf,
           greatest(0.0, 1.0 - n.distance_km / n.radius) AS d,
           CASE WHEN n.wanted IS NOT NULL AND n.wanted <> '' AND n.category = n.wanted THEN 1.0 ELSE 0.3 END AS c
    FROM near n
    LEFT JOIN feat f ON f.provider_id = n.provider_id
    LEFT JOIN uv ON uv.uid = n.user_id
    LEFT JOIN iv ON iv.pid = n.provider_id
),
q AS (
    SELECT *,
           least(1.0, 0.4 * coalesce(appr, 0)
                      + 0.6 * CASE WHEN rating IS NULL OR rating = 0 THEN 0.3 ELSE rating / 5 END) AS qual
    FROM scored
),
f AS (
    SELECT *, (0.35 * cf + 0.35 * d + 0.15 * c + 0.15 * qual) * CASE WHEN scored_pair THEN 1.1 ELSE 1.0 END AS fs
    FROM q
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY floor(fs * 1000 + 0.5 + 1e-9) / 1000 DESC, distance_km, provider_id) AS rnk,
           count(*) OVER (PARTITION BY request_id) AS total,
           list_filter([
               CASE WHEN cf > 0.6 THEN 'Matches your preferences' END,
               CASE WHEN d > 0.7 THEN 'Very close to you' END,
               CASE WHEN c > 0.8 THEN 'Specializes in ' || wanted END,
               CASE WHEN qual > 0.7 THEN 'Highly rated provider' END
           ], lambda x: x IS NOT NULL) AS rs
    FROM f
)
SELECT request_id, CAST(rnk AS INTEGER) AS rank, CAST(total AS BIGINT) AS total, provider_id, category,
       floor(distance_km * 100 + 0.5 + 1e-9) / 100 AS distance_km,
       floor(d * 1000 + 0.5 + 1e-9) / 1000 AS distance_score,
       floor(c * 1000 + 0.5 + 1e-9) / 1000 AS category_score,
       floor(cf * 1000 + 0.5 + 1e-9) / 1000 AS cf_score,
       floor(qual * 1000 + 0.5 + 1e-9) / 1000 AS quality_score,
       floor(fs * 1000 + 0.5 + 1e-9) / 1000 AS final_score,
       CASE WHEN len(rs) = 0 THEN 'Available provider' ELSE rs[1] END AS reason_for_recommendation,
       CASE WHEN len(rs) = 0 THEN ['Available provider'] ELSE rs END AS all_reasons,
       CASE WHEN rating <> 0 THEN floor(rating * 100 + 0.5 + 1e-9) / 100 END AS avg_rating,
       'hybrid' AS model_used,
       has_user_history
FROM ranked
WHERE rnk > off AND rnk <= off + lim
