SELECT
    id, unit_id, household_name, activity_status,
    coalesce((
        SELECT list(id ORDER BY full_name, id) FROM members WHERE household_id = h.id AND is_non_member IS NOT TRUE
    ), []) AS member_ids,
    coalesce((SELECT list(id ORDER BY full_name, id) FROM members WHERE household_id = h.id AND is_non_member), [])
        AS friend_ids,
    coalesce((
        SELECT list(DISTINCT minister_member_id ORDER BY minister_member_id) FROM ministering_assignments
        WHERE household_id = h.id AND minister_member_id IN (SELECT id FROM members)
    ), []) AS minister_ids,
    coalesce((SELECT list(id ORDER BY due_date, id) FROM tasks WHERE household_id = h.id), []) AS task_ids,
    coalesce((SELECT list(id ORDER BY visit_date DESC, id) FROM visits WHERE household_id = h.id), []) AS visit_ids
FROM households h
