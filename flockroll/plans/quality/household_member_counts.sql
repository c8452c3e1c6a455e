SELECT
    h.id, h.unit_id, h.household_name,
    count(m.id) FILTER (m.is_non_member IS NOT TRUE) AS member_count,
    count(m.id) FILTER (m.is_non_member) AS friend_count,
    count(m.id) AS people,
    count(m.id) = 0 AS is_orphan
FROM households h LEFT JOIN members m ON m.household_id = h.id
GROUP BY h.id, h.unit_id, h.household_name
