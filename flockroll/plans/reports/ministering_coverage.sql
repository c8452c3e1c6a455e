WITH slots AS (
    SELECT id AS household_id, unnest(['brothers', 'sisters']) AS assignment_type, unit_id, household_name
    FROM households
),
ministers AS (
    SELECT DISTINCT a.household_id, a.assignment_type, m.id, m.full_name, m.lcr_status
    FROM ministering_assignments a JOIN members m ON m.id = a.minister_member_id
)
SELECT
    household_id, assignment_type, unit_id, household_name,
    coalesce(list(full_name ORDER BY full_name) FILTER (id IS NOT NULL), []) AS minister_names,
    count(id) AS minister_count,
    count(*) FILTER (
        lcr_status NOT IN ('moved_out', 'deceased', 'on_mission', 'name_removed', 'name_removal_requested')
    ) AS available_count
FROM slots LEFT JOIN ministers USING (household_id, assignment_type)
GROUP BY ALL
