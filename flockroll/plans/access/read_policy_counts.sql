-- uses: write_policy_audit
WITH notes AS (
    FROM write_policy_audit
    WHERE allowed AND request_id IN (SELECT request_id FROM app_requests WHERE request_type = 'add_note')
),
counts AS (
    SELECT
        id AS user_id, role,
        (SELECT count(*) FROM members WHERE unit_id = u.unit_id) AS members,
        (SELECT count(*) FROM households WHERE unit_id = u.unit_id) AS households,
        (SELECT count(*) FROM visits WHERE unit_id = u.unit_id) AS visits,
        (SELECT count(*) FROM tasks WHERE unit_id = u.unit_id) AS tasks,
        (SELECT count(*) FROM member_contact_changes WHERE unit_id = u.unit_id) AS member_contact_changes,
        (SELECT count(*) FROM calling_assignments WHERE unit_id = u.unit_id) AS calling_assignments,
        (SELECT count(*) FROM callings) AS callings,
        if(role IS NULL, 0, (SELECT count(*) FROM ministering_assignments WHERE unit_id = u.unit_id))
            AS ministering_assignments,
        (role IS NOT NULL)::BIGINT AS profiles,
        if(
            role IN ('bishop', 'rs_president', 'eq_president'),
            (SELECT count(*) FROM notes WHERE unit_id = u.unit_id AND target_table = 'leadership_notes'),
            0
        ) AS leadership_notes,
        if(role = 'bishop', (SELECT count(*) FROM notes WHERE unit_id = u.unit_id AND target_table = 'bishop_notes'), 0)
            AS bishop_notes
    FROM app_users u
)
SELECT user_id, table_name, role, visible_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (user_id, role)) INTO NAME table_name VALUE visible_rows)
