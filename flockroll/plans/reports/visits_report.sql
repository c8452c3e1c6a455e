WITH attendees AS (
    SELECT visit_id, list(full_name ORDER BY full_name) AS names
    FROM (SELECT DISTINCT id AS visit_id, unnest(attendee_ids) AS id FROM visits) JOIN members USING (id)
    GROUP BY visit_id
)
SELECT
    v.id, v.unit_id, visit_date, visit_type, visit_title, recorded_by_name, household_name,
    coalesce(names, []) AS attendee_names, len(attendee_names) AS attendee_count
FROM visits v
LEFT JOIN households h ON h.id = v.household_id
LEFT JOIN attendees ON visit_id = v.id
WHERE visit_date BETWEEN '2025-07-01' AND '2026-06-30'
