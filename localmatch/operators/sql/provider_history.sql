-- Periods in which a provider exists with unchanged fields, from the snapshot and its change feed.
WITH effective AS (
    SELECT provider_id, change_id, changed_at, CASE WHEN op <> 'delete' THEN after END AS state
    FROM provider_changes WHERE op = 'delete' OR op IN ('insert', 'update') AND after IS NOT NULL
),
latest AS (
    SELECT * FROM effective QUALIFY row_number() OVER (PARTITION BY provider_id, changed_at ORDER BY change_id DESC) = 1
),
states AS (
    SELECT provider_id, changed_at AS valid_from, state::VARCHAR AS text, state FROM latest
    UNION ALL
    SELECT id, NULL, s::VARCHAR, s FROM (
        SELECT id, struct_pack(category := category, business_name := business_name, latitude := latitude,
                               longitude := longitude, status := status, is_approved := is_approved,
                               certificates := certificates, employee_count := employee_count,
                               is_active := is_active) AS s
        FROM provider_profiles)
),
turns AS (
    SELECT * FROM states
    QUALIFY text IS DISTINCT FROM lag(text) OVER (PARTITION BY provider_id ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY provider_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns
)
SELECT provider_id, row_number() OVER (PARTITION BY provider_id ORDER BY valid_from NULLS FIRST)::INT AS version,
       valid_from, valid_to, state.category, state.business_name, state.latitude, state.longitude, state.status,
       state.is_approved, state.certificates, state.employee_count, state.is_active
FROM periods WHERE state IS NOT NULL
