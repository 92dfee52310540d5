-- Share of cached requests per five-minute window ending on each minute.
WITH m AS (
    SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS minute, status FROM request_log
)
SELECT make_timestamp(e * 60000000) AS window_end, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(status = 'cached') AS BIGINT) AS cached,
       100.0 * count_if(status = 'cached') / count(*) AS hit_pct
FROM m, range(minute + 1, minute + 6) t(e)
GROUP BY e
