-- Requests and requests per second by exact status per five-minute window ending on each minute.
WITH m AS (
    SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS minute, status FROM request_log
)
SELECT make_timestamp(e * 60000000) AS window_end, status, CAST(count(*) AS BIGINT) AS requests,
       count(*) / 300.0 AS rate_per_s
FROM m, range(minute + 1, minute + 6) t(e)
GROUP BY e, status
