WITH involved AS (
    SELECT id, visit_date, member_id FROM visits UNION SELECT id, visit_date, unnest(attendee_ids) FROM visits
)
SELECT
    m.id, m.unit_id, m.full_name, h.household_name, m.lcr_status,
    coalesce((SELECT list(id ORDER BY due_date, id) FROM tasks WHERE member_id = m.id), []) AS task_ids,
    coalesce((SELECT list(id ORDER BY visit_date DESC, id) FROM involved WHERE member_id = m.id), []) AS visit_ids,
    coalesce((
        SELECT list(id ORDER BY id) FROM calling_assignments
        WHERE member_id = m.id AND archived_at IS NULL AND status NOT IN ('Released', 'Declined', 'Withdrawn')
    ), []) AS current_assignment_ids,
    coalesce((
        SELECT list(id ORDER BY released_date DESC, id) FROM calling_assignments
        WHERE member_id = m.id AND status = 'Released'
    ), []) AS past_assignment_ids,
    EXISTS (FROM member_contact_changes WHERE member_id = m.id AND NOT synced_to_lcr) AS update_pending
FROM members m LEFT JOIN households h ON h.id = m.household_id
