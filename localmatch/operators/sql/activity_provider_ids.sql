-- The provider id named by each distinct activity log's metadata, with its text.
WITH logs AS (SELECT DISTINCT id, metadata FROM activity_logs),
typed AS (
    SELECT id,
           CASE WHEN json_valid(metadata) THEN
                CASE WHEN json_type(metadata) = 'OBJECT' THEN json_type(metadata, '$.provider_id') END
           END AS kind,
           CASE WHEN json_valid(metadata) THEN
                CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.provider_id') END
           END AS txt
    FROM logs
),
parsed AS (
    SELECT id,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(txt AS BIGINT)
                WHEN kind = 'VARCHAR' AND regexp_full_match(txt, '-?[0-9]+') THEN TRY_CAST(txt AS BIGINT)
           END AS provider_id,
           txt
    FROM typed
)
SELECT id AS log_id, provider_id, CASE WHEN provider_id IS NOT NULL THEN txt END AS provider_text
FROM parsed
