-- uses: calling_queue
SELECT user_id, status, unit_id, count(*) FILTER (NOT hidden) AS visible_count, count(*) FILTER (hidden) AS hidden_count
FROM (
    SELECT
        u.id AS user_id, status, unit_id,
        (role = 'org_president' AND organization = org AND calling_name IN (
            'Relief Society President', 'Elders Quorum President', 'Sunday School President', 'Young Women President',
            'Primary President'
        )) IS TRUE AS hidden
    FROM app_users u JOIN calling_queue USING (unit_id)
    WHERE role IS NOT NULL
)
GROUP BY ALL
