-- Category, certificate and approval tags of every item of the second trainer's events.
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
items AS (
    SELECT provider_id AS item_id FROM service_requests, win WHERE created_at > lo AND created_at <= hi
    UNION SELECT item_id FROM pid2, win WHERE type = 'provider_view' AND created_at > lo AND created_at <= hi
)
SELECT i.item_id,
       CASE WHEN p.id IS NULL THEN []::VARCHAR[] ELSE [
           'category:' || coalesce(p.category, 'None'),
           'has_certificates:' || CASE WHEN p.certificates IS NOT NULL AND json_valid(p.certificates)
                 AND json_type(p.certificates) = 'ARRAY' AND json_array_length(p.certificates) > 0
                 THEN '1' ELSE '0' END,
           'is_approved:' || CASE WHEN p.is_approved THEN '1' ELSE '0' END] END AS tags
FROM items i LEFT JOIN provider_profiles p ON p.id = i.item_id
WHERE i.item_id IS NOT NULL
