SELECT
    owner_kind, owner_id,
    row_number() OVER (PARTITION BY owner_kind, owner_id ORDER BY visit_date DESC, id)::INT AS seq,
    id AS visit_id, visit_date, visit_type
FROM (
    SELECT 'unit' AS owner_kind, unit_id::VARCHAR AS owner_id, 10 AS kept, * FROM visits
    UNION ALL SELECT 'household', household_id, 3, * FROM visits
    UNION ALL SELECT 'member', member_id, 3, * FROM visits
)
WHERE visit_date IS NOT NULL AND owner_id IS NOT NULL
QUALIFY seq <= kept
