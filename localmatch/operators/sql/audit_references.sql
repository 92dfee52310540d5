-- Per reference between tables, its non-null values and those that name no row.
WITH logs AS (SELECT DISTINCT id, user_id, metadata FROM activity_logs),
named AS (
    SELECT TRY_CAST(json_extract_string(metadata, '$.provider_id') AS BIGINT) AS provider_id FROM logs
    WHERE json_valid(metadata)
      AND (json_type(metadata, '$.provider_id') IN ('BIGINT', 'UBIGINT')
           OR json_type(metadata, '$.provider_id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(metadata, '$.provider_id'), '-?[0-9]+'))
)
SELECT 'provider_profiles' AS table_name, 'user_id' AS column_name, 'users' AS target_table, count(user_id) AS checked,
       count(user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS dangling FROM provider_profiles
UNION ALL
SELECT 'service_requests' AS table_name, 'seeker_id' AS column_name, 'users' AS target_table, count(seeker_id) AS checked,
       count(seeker_id) FILTER (seeker_id NOT IN (SELECT id FROM users)) AS dangling FROM service_requests
UNION ALL
SELECT 'activity_logs' AS table_name, 'user_id' AS column_name, 'users' AS target_table, count(user_id) AS checked,
       count(user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS dangling FROM logs
UNION ALL
SELECT 'messages' AS table_name, 'sender_id' AS column_name, 'users' AS target_table, count(sender_id) AS checked,
       count(sender_id) FILTER (sender_id NOT IN (SELECT id FROM users)) AS dangling FROM messages
UNION ALL
SELECT 'services' AS table_name, 'provider_id' AS column_name, 'provider_profiles' AS target_table, count(provider_id) AS checked,
       count(provider_id) FILTER (provider_id NOT IN (SELECT id FROM provider_profiles)) AS dangling FROM services
UNION ALL
SELECT 'service_requests' AS table_name, 'provider_id' AS column_name, 'provider_profiles' AS target_table, count(provider_id) AS checked,
       count(provider_id) FILTER (provider_id NOT IN (SELECT id FROM provider_profiles)) AS dangling FROM service_requests
UNION ALL
SELECT 'employees' AS table_name, 'organization_id' AS column_name, 'provider_profiles' AS target_table, count(organization_id) AS checked,
       count(organization_id) FILTER (organization_id NOT IN (SELECT id FROM provider_profiles)) AS dangling FROM employees
UNION ALL
SELECT 'messages' AS table_name, 'receiver_id' AS column_name, 'provider_profiles' AS target_table, count(receiver_id) AS checked,
       count(receiver_id) FILTER (receiver_id NOT IN (SELECT id FROM provider_profiles)) AS dangling FROM messages
UNION ALL
SELECT 'activity_logs' AS table_name, 'metadata.provider_id' AS column_name, 'provider_profiles' AS target_table, count(provider_id) AS checked,
       count(provider_id) FILTER (provider_id NOT IN (SELECT id FROM provider_profiles)) AS dangling FROM named
UNION ALL
SELECT 'service_categories' AS table_name, 'parent_id' AS column_name, 'service_categories' AS target_table, count(parent_id) AS checked,
       count(parent_id) FILTER (parent_id NOT IN (SELECT id FROM service_categories)) AS dangling FROM service_categories
UNION ALL
SELECT 'services' AS table_name, 'category_id' AS column_name, 'service_categories' AS target_table, count(category_id) AS checked,
       count(category_id) FILTER (category_id NOT IN (SELECT id FROM service_categories)) AS dangling FROM services
UNION ALL
SELECT 'service_requests' AS table_name, 'service_id' AS column_name, 'services' AS target_table, count(service_id) AS checked,
       count(service_id) FILTER (service_id NOT IN (SELECT id FROM services)) AS dangling FROM service_requests
