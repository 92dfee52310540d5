-- Every stored request with defaults applied and the list of failing fields.
SELECT request_id, lat, lng, category,
       CAST(coalesce(radius, 10) AS INTEGER) AS radius,
       CAST(coalesce("limit", 20) AS INTEGER) AS "limit",
       CAST(coalesce("offset", 0) AS INTEGER) AS "offset",
       user_id,
       len(errs) = 0 AS is_valid,
       errs AS errors
FROM (
    SELECT *, list_filter([
        CASE WHEN lat IS NULL OR lat < -90 OR lat > 90 THEN 'lat' END,
        CASE WHEN lng IS NULL OR lng < -180 OR lng > 180 THEN 'lng' END,
        CASE WHEN coalesce(radius, 10) NOT BETWEEN 1 AND 100 THEN 'radius' END,
        CASE WHEN coalesce("limit", 20) NOT BETWEEN 1 AND 100 THEN 'limit' END,
        CASE WHEN coalesce("offset", 0) < 0 THEN 'offset' END
    ], lambda x: x IS NOT NULL) AS errs
    FROM search_requests
)
