-- uses: expected_members
SELECT
    h.id, h.unit_id, h.household_name, h.address, h.prior_activity_status,
    coalesce(list(m.full_name ORDER BY m.full_name) FILTER (m.id IS NOT NULL), []) AS member_names,
    count(m.id) AS member_count, max(m.lcr_last_seen_at) AS last_seen_at
FROM households h LEFT JOIN expected_members m ON m.household_id = h.id
WHERE h.activity_status = 'Check for Moved Out'
GROUP BY ALL
