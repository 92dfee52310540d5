-- Row counts of the four core tables.
SELECT 'Users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'Categories', CAST(count(*) AS BIGINT) FROM service_categories
UNION ALL SELECT 'Providers', CAST(count(*) AS BIGINT) FROM provider_profiles
UNION ALL SELECT 'Services', CAST(count(*) AS BIGINT) FROM services
