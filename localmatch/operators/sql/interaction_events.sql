-- The four recent interaction signals, one row per source row.
WITH logs AS (SELECT DISTINCT * FROM activity_logs),
win AS (SELECT TIMESTAMP '2026-12-01 00:00:00' AS hi, TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY AS lo),
pid AS (
    SELECT id, type, user_id, created_at,
           CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN
               CASE WHEN json_type(metadata, '$.provider_id') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract(metadata, '$.provider_id') AS BIGINT)
                    WHEN json_type(metadata, '$.provider_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(metadata, '$.provider_id'), '-?[0-9]+')
                    THEN TRY_CAST(json_extract_string(metadata, '$.provider_id') AS BIGINT) END
           END AS item_id
    FROM logs
)
SELECT 'booking' AS source, id AS source_id, seeker_id AS user_id, provider_id AS item_id,
       5.0::DOUBLE AS rating, 10 AS weight, created_at
FROM service_requests, win WHERE status = 'completed' AND created_at > lo AND created_at <= hi
UNION ALL
SELECT 'message', id, sender_id, receiver_id, 3.0, 5, created_at FROM messages, win
WHERE created_at > lo AND created_at <= hi
UNION ALL
SELECT type, id, user_id, item_id, CASE WHEN type = 'search_click' THEN 2.0 ELSE 1.0 END,
       CASE WHEN type = 'search_click' THEN 2 ELSE 1 END, created_at
FROM pid, win WHERE type IN ('search_click', 'provider_view') AND created_at > lo AND created_at <= hi
