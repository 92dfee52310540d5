-- Identity and tag features of every indexed item, each weighted 1 / (1 + number of tags).
WITH logs AS (SELECT DISTINCT * FROM activity_logs),
win AS (SELECT TIMESTAMP '2026-12-01 00:00:00' AS hi, TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY AS lo),
pid AS (
    SELECT id, type, user_id, created_at,
           CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN
               CASE WHEN json_type(metadata, '$.provider_id') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract(metadata, '$.provider_id') AS BIGINT)
                    WHEN json_type(metadata, '$.provider_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(metadata, '$.provider_id'), '-?[0-9]+')
                    THEN TRY_CAST(json_extract_string(metadata, '$.provider_id') AS BIGINT) END
           END END AS item_id
    FROM logs
),
strength AS (
    SELECT user_id, item_id, max(rating) AS rating, CAST(sum(weight) AS BIGINT) AS total_weight,
           max(created_at) AS last_interaction
    FROM (
        SELECT seeker_id AS user_id, provider_id AS item_id, 5.0 AS rating, 10 AS weight, created_at
        FROM service_requests, win WHERE status = 'completed' AND created_at > lo AND created_at <= hi
        UNION ALL SELECT sender_id, receiver_id, 3.0, 5, created_at FROM messages, win
        WHERE created_at > lo AND created_at <= hi
        UNION ALL SELECT user_id, item_id, CASE WHEN type = 'search_click' THEN 2.0 ELSE 1.0 END,
               CASE WHEN type = 'search_click' THEN 2 ELSE 1 END, created_at
        FROM pid, win WHERE type IN ('search_click', 'provider_view') AND created_at > lo AND created_at <= hi
    ) WHERE user_id > 0 AND item_id > 0
    GROUP BY user_id, item_id HAVING sum(weight) >= 1
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY last_interaction DESC, user_id, item_id) AS pos FROM strength
),
first_user AS (SELECT user_id AS id, min(pos) AS first FROM ordered GROUP BY user_id),
first_item AS (SELECT item_id AS id, min(pos) AS first FROM ordered GROUP BY item_id),
idx AS (SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS idx FROM first_user
UNION ALL
SELECT 'item', id, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) FROM first_item)
, tg AS (
SELECT * FROM (WITH f AS (
WITH logs AS (SELECT DISTINCT * FROM activity_logs),
win AS (SELECT TIMESTAMP '2026-12-01 00:00:00' AS hi, TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY AS lo),
pid AS (
    SELECT id, type, user_id, created_at,
           CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN
               CASE WHEN json_type(metadata, '$.provider_id') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract(metadata, '$.provider_id') AS BIGINT)
                    WHEN json_type(metadata, '$.provider_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(metadata, '$.provider_id'), '-?[0-9]+')
                    THEN TRY_CAST(json_extract_string(metadata, '$.provider_id') AS BIGINT) END
           END END AS item_id
    FROM logs
),
ev AS (
    SELECT seeker_id AS user_id, provider_id AS item_id, 10 AS weight FROM service_requests, win
    WHERE status = 'completed' AND created_at > lo AND created_at <= hi
    UNION ALL SELECT sender_id, receiver_id, 5 FROM messages, win WHERE created_at > lo AND created_at <= hi
    UNION ALL SELECT user_id, item_id, CASE WHEN type = 'search_click' THEN 2 ELSE 1 END
    FROM pid, win WHERE type IN ('search_click', 'provider_view') AND created_at > lo AND created_at <= hi
),
items AS (
    SELECT DISTINCT item_id FROM ev WHERE user_id > 0 AND item_id > 0
),
b AS (
    SELECT service_id, count(id) AS n, sum(seeker_rating) AS rs, count(seeker_rating) AS rn
    FROM service_requests WHERE service_id IS NOT NULL GROUP BY service_id
),
s AS (
    SELECT sv.provider_id, count(sv.id) AS service_count, coalesce(sum(b.n), 0) AS booking_count,
           sum(b.rs) AS rs, coalesce(sum(b.rn), 0) AS rn
    FROM services sv LEFT JOIN b ON b.service_id = sv.id WHERE sv.provider_id IS NOT NULL
    GROUP BY sv.provider_id
)
SELECT p.id AS item_id, p.category,
       CAST(coalesce(p.employee_count, 0) AS INTEGER) AS employee_count,
       CASE WHEN p.is_approved THEN 1 ELSE 0 END AS is_approved,
       CASE WHEN p.certificates IS NOT NULL AND json_valid(p.certificates)
                 AND json_type(p.certificates) = 'ARRAY' AND json_array_length(p.certificates) > 0
            THEN 1 ELSE 0 END AS has_certificates,
       CASE WHEN s.rn > 0 THEN s.rs / s.rn ELSE 0.0 END AS avg_rating,
       CAST(coalesce(s.service_count, 0) AS BIGINT) AS service_count,
       CAST(coalesce(s.booking_count, 0) AS BIGINT) AS booking_count
FROM provider_profiles p JOIN items i ON i.item_id = p.id LEFT JOIN s ON s.provider_id = p.id

)
SELECT item_id, list_sort(list_filter([
    CASE WHEN lower(category) IN ('plumbing', 'electrical', 'carpentry', 'cleaning', 'moving', 'painting', 'hvac')
         THEN 'category_' || lower(category) ELSE 'category_other' END,
    CASE WHEN is_approved = 1 THEN 'is_approved' END,
    CASE WHEN has_certificates = 1 THEN 'has_certificates' END,
    CASE WHEN employee_count > 5 THEN 'high_employee_count' END,
    CASE WHEN avg_rating > 4.0 THEN 'high_rating' END,
    CASE WHEN service_count > 3 THEN 'active_provider' END,
    CASE WHEN booking_count > 10 THEN 'established' END
], lambda x: x IS NOT NULL)) AS tags
FROM f)
),
feats AS (
    SELECT i.idx AS item_idx, i.id AS item_id, coalesce(t.tags, []::VARCHAR[]) AS tags
    FROM idx i LEFT JOIN tg t ON t.item_id = i.id WHERE i.kind = 'item'
)
SELECT CAST(item_idx AS INTEGER) AS item_idx, unnest(list_prepend('item:' || item_id, tags)) AS feature,
       1.0 / (1 + len(tags)) AS weight
FROM feats
