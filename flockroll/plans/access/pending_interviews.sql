SELECT
    u.id AS user_id, a.id AS assignment_id, u.unit_id,
    if(interview_assigned_to = u.id, 'person', 'group') AS assigned_as, m.full_name AS member_name, calling_name,
    interview_date
FROM app_users u
JOIN calling_assignments a ON a.unit_id = u.unit_id
LEFT JOIN callings c ON c.id = a.calling_id
LEFT JOIN members m ON m.id = a.member_id
WHERE role IS NOT NULL AND status = 'Approved' AND archived_at IS NULL
    AND (interview_assigned_to = u.id OR interview_assigned_group = 'bishopric' AND role IN ('bishop', 'bishopric'))
