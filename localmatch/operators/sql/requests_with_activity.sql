-- Every booking with each distinct log of its seeker naming its provider as decimal text.
WITH logs AS (SELECT DISTINCT id, user_id, metadata FROM activity_logs),
typed AS (
    SELECT id, user_id, metadata,
           CASE WHEN json_valid(metadata) THEN
                CASE WHEN json_type(metadata) = 'OBJECT' THEN json_type(metadata, '$.provider_id') END
           END AS kind,
           CASE WHEN json_valid(metadata) THEN
                CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.provider_id') END
           END AS txt
    FROM logs
),
named AS (
    SELECT id, user_id, metadata, txt AS provider_text FROM typed
    WHERE (kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(txt AS BIGINT) IS NOT NULL)
       OR (kind = 'VARCHAR' AND regexp_full_match(txt, '-?[0-9]+') AND TRY_CAST(txt AS BIGINT) IS NOT NULL)
)
SELECT b.id AS booking_id, n.id AS log_id, n.metadata
FROM service_requests b
LEFT JOIN named n ON n.user_id = b.seeker_id AND n.provider_text = CAST(b.provider_id AS VARCHAR)
