-- Viewers of each provider, and those with a later message or completed booking.
WITH logs AS (SELECT DISTINCT * FROM activity_logs),
views AS (
    SELECT user_id, TRY_CAST(json_extract_string(metadata, '$.provider_id') AS BIGINT) AS item_id, created_at
    FROM logs
    WHERE type IN ('provider_view', 'search_click') AND json_valid(metadata)
      AND (json_type(metadata, '$.provider_id') IN ('BIGINT', 'UBIGINT')
           OR json_type(metadata, '$.provider_id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(metadata, '$.provider_id'), '-?[0-9]+'))
),
win AS (SELECT TIMESTAMP '2026-12-01 00:00:00' AS hi, TIMESTAMP '2026-11-01 00:00:00' AS lo),
first_view AS (
    SELECT user_id, item_id, min(created_at) AS viewed FROM views, win
    WHERE user_id > 0 AND item_id > 0 AND created_at > lo AND created_at <= hi GROUP BY ALL
)
SELECT item_id AS provider_id, count(*) AS viewers,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM messages m, win WHERE m.sender_id = v.user_id AND m.receiver_id = v.item_id
             AND m.created_at >= v.viewed AND m.created_at <= hi)) AS contacted,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM service_requests b, win WHERE b.seeker_id = v.user_id AND b.provider_id = v.item_id
             AND b.status = 'completed' AND b.created_at >= v.viewed AND b.created_at <= hi)) AS booked,
       booked / viewers AS conversion_rate
FROM first_view v GROUP BY item_id
