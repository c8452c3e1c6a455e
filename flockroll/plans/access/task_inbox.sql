-- uses: ranked_users
SELECT
    u.id AS user_id, t.id AS task_id, task_org,
    row_number() OVER (
        PARTITION BY u.id, task_org
        ORDER BY list_position(['Urgent', 'High', 'Medium', 'Low'], priority), due_date, t.id
    )::INT AS seq,
    task_title, priority, due_date, (due_date < '2026-07-01') IS TRUE AS overdue,
    if(assigned_to = u.id, 'person', 'group') AS assigned_as
FROM ranked_users u JOIN tasks t USING (unit_id)
WHERE status IN ('Not Started', 'In Progress')
    AND (assigned_to = u.id OR assign_to_bishopric AND role IN ('bishop', 'bishopric', 'exec_sec', 'ward_clerk'))
    AND (user_rank = 1 OR user_rank <= permission_level)
