-- Fit of every distinct offered provider category to every distinct wanted request category.
WITH edges AS (
    SELECT c.name AS child, p.name AS parent, c.parent_id AS pid
    FROM service_categories c JOIN service_categories p ON c.parent_id = p.id
),
w AS (SELECT DISTINCT category AS wanted FROM search_requests),
o AS (SELECT DISTINCT category AS offered FROM provider_profiles)
SELECT wanted, offered,
       CASE WHEN wanted IS NULL OR wanted = '' THEN 0.5
            WHEN offered = wanted THEN 1.0
            WHEN EXISTS (SELECT 1 FROM edges e WHERE e.child = offered AND e.parent = wanted) THEN 0.8
            WHEN EXISTS (SELECT 1 FROM edges e WHERE e.child = wanted AND e.parent = offered) THEN 0.7
            WHEN EXISTS (SELECT 1 FROM edges e1 JOIN edges e2 ON e1.pid = e2.pid
                         WHERE e1.child = wanted AND e2.child = offered) THEN 0.6
            ELSE 0.0 END::DOUBLE AS category_score
FROM w, o
