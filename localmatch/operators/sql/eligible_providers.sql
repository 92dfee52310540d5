-- Providers that may be recommended: active, status exactly 'active', both coordinates present.
SELECT id, user_id, category, business_name, latitude, longitude, is_approved, certificates, employee_count
FROM provider_profiles
WHERE is_active AND status = 'active' AND latitude IS NOT NULL AND longitude IS NOT NULL
