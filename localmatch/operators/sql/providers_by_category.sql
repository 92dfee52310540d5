-- Active providers per exact category text.
SELECT category, CAST(count(*) AS BIGINT) AS provider_count
FROM provider_profiles WHERE is_active AND status = 'active'
GROUP BY category
