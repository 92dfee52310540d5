-- Latency and error alerts: runs of at least six consecutive breaching window ends.
WITH m AS (
    SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS minute, status, latency_s FROM request_log
),
c AS (
    SELECT e, count(*) AS n, count_if(status = 'error') AS errs,
           count_if(latency_s <= 0.05) AS b1, count_if(latency_s <= 0.1) AS b2,
           count_if(latency_s <= 0.25) AS b3, count_if(latency_s <= 0.5) AS b4,
           count_if(latency_s <= 1) AS b5, count_if(latency_s <= 2.5) AS b6,
           count_if(latency_s <= 5) AS b7, count_if(latency_s <= 10) AS b8
    FROM m, range(minute + 1, minute + 6) t(e) GROUP BY e
),
p AS (
    SELECT e, errs > 0.05 * n AS err_breach,
           CASE WHEN b1 >= 0.95 * n THEN 0.05 * (0.95 * n) / b1
                WHEN b2 >= 0.95 * n THEN 0.05 + 0.05 * (0.95 * n - b1) / (b2 - b1)
                WHEN b3 >= 0.95 * n THEN 0.1 + 0.15 * (0.95 * n - b2) / (b3 - b2)
                WHEN b4 >= 0.95 * n THEN 0.25 + 0.25 * (0.95 * n - b3) / (b4 - b3)
                WHEN b5 >= 0.95 * n THEN 0.5 + 0.5 * (0.95 * n - b4) / (b5 - b4)
                WHEN b6 >= 0.95 * n THEN 1 + 1.5 * (0.95 * n - b5) / (b6 - b5)
                WHEN b7 >= 0.95 * n THEN 2.5 + 2.5 * (0.95 * n - b6) / (b7 - b6)
                WHEN b8 >= 0.95 * n THEN 5 + 5 * (0.95 * n - b7) / (b8 - b7)
                ELSE 10 END > 0.5 AS lat_breach
    FROM c
),
b AS (
    SELECT 'latency' AS rule, e FROM p WHERE lat_breach
    UNION ALL SELECT 'errors', e FROM p WHERE err_breach
),
g AS (SELECT rule, e, e - row_number() OVER (PARTITION BY rule ORDER BY e) AS grp FROM b)
SELECT rule, make_timestamp(min(e) * 60000000) AS breach_start,
       make_timestamp((min(e) + 5) * 60000000) AS fired_at,
       make_timestamp(max(e) * 60000000) AS breach_end
FROM g GROUP BY rule, grp HAVING count(*) >= 6
