-- uses: calling_queue
SELECT
    u.id AS user_id, q.id AS assignment_id, unit_id, row_number() OVER (PARTITION BY u.id ORDER BY q.seq)::INT AS seq,
    status, calling_name, organization, member_name, releasing_member_name, interviewer, interview_date
FROM app_users u
JOIN calling_queue q USING (unit_id)
WHERE role IS NOT NULL
    AND (
        role = 'org_president'
        AND organization = org
        AND calling_name IN (
            'Relief Society President', 'Elders Quorum President', 'Sunday School President',
            'Young Women President', 'Primary President'
        )
    ) IS NOT TRUE
