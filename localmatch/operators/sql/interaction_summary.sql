-- Input sizes of both trainers and whether each reaches 1,000 interactions.
WITH logs AS (SELECT DISTINCT * FROM activity_logs),
win AS (SELECT TIMESTAMP '2026-12-01 00:00:00' AS hi, TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY AS lo),
pid AS (
    SELECT id, type, user_id, created_at, metadata,
           CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN
               json_type(metadata, '$.provider_id') END END AS kind,
           CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN
               json_extract_string(metadata, '$.provider_id') END END AS txt
    FROM logs
),
pid2 AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(txt AS BIGINT)
                   WHEN kind = 'VARCHAR' AND regexp_full_match(txt, '-?[0-9]+') THEN TRY_CAST(txt AS BIGINT)
              END AS item_id
    FROM pid
),
ev AS (
    SELECT seeker_id AS user_id, provider_id AS item_id, 10 AS weight FROM service_requests, win
    WHERE status = 'completed' AND created_at > lo AND created_at <= hi
    UNION ALL SELECT sender_id, receiver_id, 5 FROM messages, win WHERE created_at > lo AND created_at <= hi
    UNION ALL SELECT user_id, item_id, CASE WHEN type = 'search_click' THEN 2 ELSE 1 END
    FROM pid2, win WHERE type IN ('search_click', 'provider_view') AND created_at > lo AND created_at <= hi
),
strength AS (
    SELECT user_id, item_id FROM ev WHERE user_id > 0 AND item_id > 0
    GROUP BY user_id, item_id HAVING sum(weight) >= 1
),
booked AS (
    SELECT b.id AS source_id, n.id AS log_id, b.seeker_id AS user_id, b.provider_id AS item_id
    FROM service_requests b CROSS JOIN win
    LEFT JOIN pid2 n ON n.user_id = b.seeker_id AND n.item_id IS NOT NULL
                    AND n.txt = CAST(b.provider_id AS VARCHAR)
    WHERE b.created_at > lo AND b.created_at <= hi
),
views AS (
    SELECT id AS source_id, id AS log_id, user_id, item_id FROM pid2, win
    WHERE type = 'provider_view' AND created_at > lo AND created_at <= hi
),
training AS (SELECT user_id, item_id FROM booked UNION ALL SELECT user_id, item_id FROM views)
SELECT 'hybrid' AS trainer, CAST(count(*) AS BIGINT) AS interactions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT item_id) AS BIGINT) AS items,
       count(*) >= 1000 AS enough
FROM strength
UNION ALL
SELECT 'training', CAST(count(*) AS BIGINT), CAST(count(DISTINCT user_id) AS BIGINT),
       CAST(count(DISTINCT item_id) AS BIGINT), count(*) >= 1000
FROM training
