SELECT
    entity, unit_id, status, count(*) AS n,
    row_number() OVER (PARTITION BY entity, unit_id ORDER BY count(*) DESC, status)::INT AS seq
FROM (
    SELECT 'household' AS entity, unit_id, activity_status AS status FROM households
    UNION ALL
    SELECT 'member', unit_id, lcr_status FROM members WHERE is_non_member IS NOT TRUE
)
GROUP BY GROUPING SETS ((entity, unit_id, status), (entity, status))
