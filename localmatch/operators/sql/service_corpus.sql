-- Text of each active service: title, description and category name joined by spaces.
SELECT s.id AS service_id,
       coalesce(s.title, '') || ' ' || coalesce(s.description, '') || ' ' || coalesce(c.name, '') AS text
FROM services s LEFT JOIN service_categories c ON c.id = s.category_id
WHERE s.is_active
