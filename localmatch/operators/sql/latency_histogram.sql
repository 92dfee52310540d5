-- Cumulative latency buckets and interpolated p95 per five-minute window ending on each minute.
WITH m AS (
    SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS minute, latency_s FROM request_log
),
w AS (
    SELECT e AS end_minute, latency_s FROM m, range(minute + 1, minute + 6) t(e)
),
c AS (
    SELECT end_minute, count(*) AS n,
           count_if(latency_s <= 0.05) AS le_0_05, count_if(latency_s <= 0.1) AS le_0_1,
           count_if(latency_s <= 0.25) AS le_0_25, count_if(latency_s <= 0.5) AS le_0_5,
           count_if(latency_s <= 1) AS le_1, count_if(latency_s <= 2.5) AS le_2_5,
           count_if(latency_s <= 5) AS le_5, count_if(latency_s <= 10) AS le_10
    FROM w GROUP BY end_minute
)
SELECT make_timestamp(end_minute * 60000000) AS window_end,
       CAST(n AS BIGINT) AS n, le_0_05, le_0_1, le_0_25, le_0_5, le_1, le_2_5, le_5, le_10,
       CASE WHEN le_0_05 >= 0.95 * n THEN 0 + 0.05 * (0.95 * n - 0) / (le_0_05 - 0)
            WHEN le_0_1 >= 0.95 * n THEN 0.05 + 0.05 * (0.95 * n - le_0_05) / (le_0_1 - le_0_05)
            WHEN le_0_25 >= 0.95 * n THEN 0.1 + 0.15 * (0.95 * n - le_0_1) / (le_0_25 - le_0_1)
            WHEN le_0_5 >= 0.95 * n THEN 0.25 + 0.25 * (0.95 * n - le_0_25) / (le_0_5 - le_0_25)
            WHEN le_1 >= 0.95 * n THEN 0.5 + 0.5 * (0.95 * n - le_0_5) / (le_1 - le_0_5)
            WHEN le_2_5 >= 0.95 * n THEN 1 + 1.5 * (0.95 * n - le_1) / (le_2_5 - le_1)
            WHEN le_5 >= 0.95 * n THEN 2.5 + 2.5 * (0.95 * n - le_2_5) / (le_5 - le_2_5)
            WHEN le_10 >= 0.95 * n THEN 5 + 5 * (0.95 * n - le_5) / (le_10 - le_5)
            ELSE 10 END AS p95
FROM c
