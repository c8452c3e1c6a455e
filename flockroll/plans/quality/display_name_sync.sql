WITH keyed AS (
    SELECT *, 'insert' AS operation, coalesce(nullif(original_full_name, ''), full_name) AS new_original FROM members
    UNION ALL
    SELECT *, 'update', if(preferred_name NOT IN ('', full_name), full_name, original_full_name) FROM members
),
named AS (
    SELECT *, coalesce(nullif(preferred_name, ''), nullif(new_original, ''), full_name) AS new_name FROM keyed
)
SELECT
    id, operation, new_name AS full_name, new_original AS original_full_name,
    new_name <> named.full_name OR new_original IS DISTINCT FROM named.original_full_name AS changed
FROM named
