-- Service rows given by names, matched back to every provider and category with those names.
WITH rows AS (
    SELECT s.id AS row_id, s.title, p.business_name, c.name AS category_name
    FROM services s
    LEFT JOIN provider_profiles p ON p.id = s.provider_id
    LEFT JOIN service_categories c ON c.id = s.category_id
)
SELECT r.row_id, r.title, p.id AS provider_id, c.id AS category_id
FROM rows r
JOIN provider_profiles p ON p.business_name = r.business_name
JOIN service_categories c ON c.name = r.category_name
