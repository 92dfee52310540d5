-- Bookings of the last seven days and whether hybrid ranking may run, for enabled false and true.
WITH n AS (
    SELECT count(*) AS c FROM service_requests
    WHERE created_at > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY
      AND created_at <= TIMESTAMP '2026-12-01 00:00:00'
)
SELECT e AS enabled, CAST(c AS BIGINT) AS recent_bookings, e AND c >= 1000 AS gate
FROM n, (VALUES (false), (true)) v(e)
