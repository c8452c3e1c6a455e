-- uses: expected_members
SELECT
    *, row_number() OVER (PARTITION BY unit_id ORDER BY last_visit_date NULLS FIRST, household_name, id)::INT AS seq
FROM (
    SELECT
        id, unit_id, household_name, activity_status,
        (SELECT max(visit_date) FROM visits WHERE household_id = h.id) AS last_visit_date,
        (SELECT count(*) FROM expected_members WHERE household_id = h.id) AS people,
        (
            SELECT count(DISTINCT minister_member_id) FROM ministering_assignments
            WHERE household_id = h.id AND minister_member_id IN (SELECT id FROM members)
        ) AS minister_count,
        (SELECT count(*) FROM tasks WHERE household_id = h.id AND status IN ('Not Started', 'In Progress'))
            AS open_tasks
    FROM households h
)
WHERE people > 0
    AND coalesce(activity_status, '')
        NOT IN ('Do NOT Contact', 'Do NOT Contact - Hostile', 'Moved Out', 'Check for Moved Out')
    AND (last_visit_date IS NULL OR DATE '2026-07-01' - last_visit_date > 90)
