-- uses: pending_interviews, task_inbox, role_extracts
SELECT
    id AS user_id, unit_id, role,
    (SELECT count(*) FROM pending_interviews i WHERE i.user_id = u.id) AS interview_count,
    (SELECT min(interview_date) FROM pending_interviews i WHERE i.user_id = u.id AND interview_date >= '2026-07-01')
        AS next_interview,
    (SELECT count(*) FROM task_inbox t WHERE t.user_id = u.id) AS open_tasks,
    (SELECT count(*) FROM task_inbox t WHERE t.user_id = u.id AND overdue) AS overdue_tasks,
    coalesce((
        SELECT list(v.id ORDER BY visit_date DESC, v.id)[:5]
        FROM role_extracts e JOIN visits v USING (id)
        WHERE table_name = 'visits' AND viewer_rank = user_rank AND v.unit_id = u.unit_id AND visit_date <= '2026-07-01'
    ), []) AS recent_visit_ids
FROM ranked_users u
