-- Dense user and item indices in order of first appearance, newest interaction first.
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
u AS (SELECT user_id AS id, min(pos) AS first FROM ordered GROUP BY user_id),
i AS (SELECT item_id AS id, min(pos) AS first FROM ordered GROUP BY item_id)
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS idx FROM u
UNION ALL
SELECT 'item', id, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) FROM i
