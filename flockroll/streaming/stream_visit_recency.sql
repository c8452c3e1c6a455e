SELECT
    h.id AS household_id, h.unit_id, count(v.id) AS visit_count, max(visit_date) AS last_visit_date,
    CASE
        WHEN last_visit_date IS NULL THEN 'none'
        WHEN last_visit_date >= DATE '2026-07-01' - 30 THEN 'recent'
        WHEN last_visit_date >= DATE '2026-07-01' - 90 THEN 'aging'
        ELSE 'overdue'
    END AS band
FROM households h LEFT JOIN visits v ON v.household_id = h.id
GROUP BY h.id, h.unit_id
