-- Path from a root to every reachable category.
WITH RECURSIVE paths(id, name, depth, path) AS (
    SELECT id, name, 1, name FROM service_categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, c.name, p.depth + 1, p.path || ' > ' || c.name
    FROM service_categories c JOIN paths p ON c.parent_id = p.id
)
SELECT id, name, CAST(depth AS INTEGER) AS depth, path FROM paths
