-- Request coordinates range-checked; valid ones rounded half up to 6 decimals.
SELECT request_id,
       CASE WHEN ok THEN floor(lat * 1000000 + 0.5 + 1e-9) / 1000000 END AS lat,
       CASE WHEN ok THEN floor(lng * 1000000 + 0.5 + 1e-9) / 1000000 END AS lng,
       ok AS is_valid
FROM (
    SELECT *, coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) AS ok
    FROM search_requests
)
