-- Stand-in model scores of the interaction pairs whose user and provider both have vectors.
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
pairs AS (
    SELECT user_id, item_id FROM ev WHERE user_id > 0 AND item_id > 0
    GROUP BY user_id, item_id HAVING sum(weight) >= 1
),
e AS (SELECT count(*) AS n FROM embeddings),
uv AS (
    SELECT u.id AS user_id, x.embedding AS v FROM users u CROSS JOIN e
    JOIN embeddings x ON x.vec_id = e.n - 1 - (u.id % e.n) WHERE u.id % 5 <> 4 AND x.embedding IS NOT NULL
),
iv AS (
    SELECT p.id AS item_id, x.embedding AS v FROM provider_profiles p CROSS JOIN e
    JOIN embeddings x ON x.vec_id = p.id % e.n WHERE p.id % 7 <> 6 AND x.embedding IS NOT NULL
)
SELECT p.user_id, p.item_id,
       list_sum(list_transform(list_zip(uv.v, iv.v), lambda z: z[1]::DOUBLE * z[2]::DOUBLE)) AS score
FROM pairs p JOIN uv ON uv.user_id = p.user_id JOIN iv ON iv.item_id = p.item_id
