-- uses: expected_members
SELECT
    m.id, m.unit_id, h.household_name, m.full_name, m.lcr_status, m.lcr_last_seen_at, i.last_import,
    m.lcr_status = 'unknown' AS top_priority,
    row_number() OVER (
        PARTITION BY m.unit_id ORDER BY h.household_name, m.lcr_status <> 'unknown', m.full_name, m.id
    )::INT AS seq
FROM expected_members m
JOIN (
    SELECT unit_id, max(lcr_last_seen_at) AS last_import FROM members WHERE is_non_member IS NOT TRUE GROUP BY unit_id
) i USING (unit_id)
LEFT JOIN households h ON h.id = m.household_id
WHERE coalesce(m.lcr_last_seen_at, '-infinity') < i.last_import - INTERVAL 1 HOUR
    AND h.activity_status IS DISTINCT FROM 'Check for Moved Out'
