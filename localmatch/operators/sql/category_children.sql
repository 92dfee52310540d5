-- Direct children of each parent category, sorted by name.
SELECT p.name AS parent_name, list_sort(list(c.name)) AS children
FROM service_categories c JOIN service_categories p ON c.parent_id = p.id
GROUP BY p.name
