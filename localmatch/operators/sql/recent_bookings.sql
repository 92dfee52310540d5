-- Bookings of the 30 days up to 2026-12-01, lower bound excluded.
SELECT * FROM service_requests
WHERE created_at > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY
  AND created_at <= TIMESTAMP '2026-12-01 00:00:00'
