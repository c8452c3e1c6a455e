-- uses: status_vocabularies
WITH cells (table_name, row_id, column_name, bad_value) AS (
    FROM (UNPIVOT (SELECT 'households', id, activity_status FROM households) ON activity_status)
    UNION ALL FROM (
        UNPIVOT (SELECT 'members', id, lcr_status, gender, household_id FROM members)
        ON lcr_status, gender, household_id
    )
    UNION ALL FROM (
        UNPIVOT (
            SELECT
                'calling_assignments' AS t, id, status, interview_assigned_group, household_id, member_id, calling_id,
                interview_assigned_to, released_by, archived_by
            FROM calling_assignments
        ) ON COLUMNS(* EXCLUDE (t, id))
    )
    UNION ALL FROM (
        UNPIVOT (SELECT 'visits', id, visit_type, household_id, member_id FROM visits)
        ON visit_type, household_id, member_id
    )
    UNION ALL FROM (
        UNPIVOT (SELECT 'tasks', id, status, priority, household_id, member_id, visit_id FROM tasks)
        ON status, priority, household_id, member_id, visit_id
    )
    UNION ALL FROM (
        UNPIVOT (SELECT 'ministering_assignments', id, household_id, minister_member_id FROM ministering_assignments)
        ON household_id, minister_member_id
    )
    UNION ALL FROM (UNPIVOT (SELECT 'member_contact_changes', id, member_id FROM member_contact_changes) ON member_id)
)
SELECT
    table_name, row_id, column_name, if(regexp_matches(column_name, '_(id|to|by)$'), 'reference', 'domain') AS rule,
    bad_value
FROM cells
WHERE NOT CASE
    WHEN column_name = 'activity_status' THEN bad_value IN (SELECT unnest(household_statuses) FROM status_vocabularies)
    WHEN column_name = 'lcr_status' THEN bad_value IN (SELECT unnest(member_statuses) FROM status_vocabularies)
    WHEN column_name = 'gender' THEN bad_value IN ('M', 'F')
    WHEN column_name = 'interview_assigned_group' THEN bad_value = 'bishopric'
    WHEN column_name = 'priority' THEN bad_value IN ('Low', 'Medium', 'High', 'Urgent')
    WHEN column_name = 'visit_type' THEN bad_value IN (
        'Home Visit', 'Phone Call', 'Text Message', 'In-Person Meeting', 'Email', 'Sacrament', 'Interview', 'Other'
    )
    WHEN column_name = 'status' AND table_name = 'tasks'
        THEN bad_value IN ('Not Started', 'In Progress', 'Completed', 'Abandoned')
    WHEN column_name = 'status' THEN bad_value IN (
        'Discussing', 'Proposed', 'Approved', 'Extended', 'Accepted', 'Sustained', 'Set Apart', 'Active', 'On Hold',
        'Pending Release', 'Released', 'Declined', 'Withdrawn'
    )
    WHEN column_name = 'household_id' THEN bad_value IN (SELECT id FROM households)
    WHEN column_name LIKE '%member_id' THEN bad_value IN (SELECT id FROM members)
    WHEN column_name = 'visit_id' THEN bad_value IN (SELECT id FROM visits)
    WHEN column_name = 'calling_id' THEN bad_value IN (SELECT id FROM callings)
    ELSE bad_value IN (SELECT id FROM app_users)
END
UNION ALL
SELECT 'calling_assignments', id, 'interview_assigned_group', 'single_target', interview_assigned_group
FROM calling_assignments
WHERE interview_assigned_to IS NOT NULL AND interview_assigned_group IS NOT NULL
