WITH staged AS (
    SELECT
        *,
        list_position([
            'Discussing', 'Proposed', 'Approved', 'Extended', 'Accepted', 'Sustained', 'Set Apart', 'On Hold',
            'Pending Release'
        ], status) AS step
    FROM calling_assignments
)
SELECT
    a.id, a.unit_id, row_number() OVER (PARTITION BY a.unit_id ORDER BY step, calling_name, a.id)::INT AS seq, status,
    calling_name, organization, m.full_name AS member_name, releasing_member_name,
    coalesce(interview_assigned_group, interview_assigned_to, '') AS selection,
    CASE WHEN step BETWEEN 3 AND 6 THEN if(interview_assigned_group = 'bishopric', 'Bishopric', u.full_name) END
        AS interviewer,
    CASE WHEN step BETWEEN 3 AND 6 THEN interview_date END AS interview_date
FROM staged a
LEFT JOIN callings c ON c.id = a.calling_id
LEFT JOIN members m ON m.id = a.member_id
LEFT JOIN app_users u ON u.id = a.interview_assigned_to
WHERE archived_at IS NULL AND step IS NOT NULL
