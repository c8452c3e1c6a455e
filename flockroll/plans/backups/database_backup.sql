SELECT DATE '2026-07-01' AS snapshot_date, coalesce(name, 'Total') AS table_name, sum(size)::BIGINT AS row_count
FROM (
    SELECT 'members' AS name, count(*) AS size FROM members
    UNION ALL SELECT 'households', count(*) FROM households
    UNION ALL SELECT 'member_contact_changes', count(*) FROM member_contact_changes
    UNION ALL SELECT 'callings', count(*) FROM callings
    UNION ALL SELECT 'calling_assignments', count(*) FROM calling_assignments
    UNION ALL SELECT 'ministering_assignments', count(*) FROM ministering_assignments
    UNION ALL SELECT 'visits', count(*) FROM visits
    UNION ALL SELECT 'tasks', count(*) FROM tasks
    UNION ALL SELECT 'app_users', count(*) FROM app_users
)
GROUP BY ROLLUP (name)
