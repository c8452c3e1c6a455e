WITH posts AS (
    SELECT unit_id, unnest((SELECT list(id) FROM callings WHERE is_active)) AS calling_id
    FROM (SELECT DISTINCT unit_id FROM calling_assignments)
),
holders AS (
    SELECT DISTINCT a.unit_id, a.calling_id, a.member_id, m.full_name
    FROM calling_assignments a JOIN members m ON m.id = a.member_id
    WHERE status = 'Active'
)
SELECT
    unit_id, calling_id, calling_name, organization, max_holders,
    coalesce(list(full_name ORDER BY full_name) FILTER (member_id IS NOT NULL), []) AS holder_names,
    count(member_id) AS holder_count,
    if(max_holders IS NULL, NULL, greatest(max_holders - holder_count, 0)) AS vacancies
FROM posts JOIN callings ON id = calling_id LEFT JOIN holders USING (unit_id, calling_id)
GROUP BY unit_id, calling_id, calling_name, organization, max_holders
