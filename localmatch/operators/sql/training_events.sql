-- Recent bookings with each matching activity log, plus recent provider views.
WITH logs AS (SELECT DISTINCT * FROM activity_logs),
win AS (SELECT TIMESTAMP '2026-12-01 00:00:00' AS hi, TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY AS lo),
typed AS (
    SELECT *,
           CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN
               json_type(metadata, '$.provider_id') END END AS kind,
           CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN
               json_extract_string(metadata, '$.provider_id') END END AS txt
    FROM logs
),
parsed AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(txt AS BIGINT)
                   WHEN kind = 'VARCHAR' AND regexp_full_match(txt, '-?[0-9]+') THEN TRY_CAST(txt AS BIGINT)
              END AS pid
    FROM typed
)
SELECT 'booking' AS branch, b.id AS source_id, n.id AS log_id, b.seeker_id AS user_id,
       b.provider_id AS item_id, b.status AS interaction_type, b.seeker_rating AS rating,
       b.created_at AS event_time, n.metadata
FROM service_requests b CROSS JOIN win
LEFT JOIN parsed n ON n.user_id = b.seeker_id AND n.pid IS NOT NULL AND n.txt = CAST(b.provider_id AS VARCHAR)
WHERE b.created_at > lo AND b.created_at <= hi
UNION ALL
SELECT 'view', id, id, user_id, pid, 'view', NULL::DOUBLE, created_at, metadata
FROM parsed, win WHERE type = 'provider_view' AND created_at > lo AND created_at <= hi
