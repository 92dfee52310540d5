-- Each provider's point where both coordinates exist.
SELECT id AS provider_id,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN {'lat': latitude, 'lng': longitude} END AS point
FROM provider_profiles
