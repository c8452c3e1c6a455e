-- uses: distinct_requests
WITH judged AS (
    SELECT
        r.*, target_table = 'tasks' AS is_task,
        nullif(body ->> if(is_task, 'task_title', 'calling_name'), '') AS name,
        coalesce(nullif(body ->> 'priority', ''), 'Medium') AS urgency,
        nullif(body ->> 'due_date', '') AS due,
        CASE
            WHEN NOT signed_in OR NOT is_task AND actor_role IS NULL THEN 'denied'
            WHEN body IS NULL THEN 'bad_payload'
            WHEN is_task AND h.id IS DISTINCT FROM target_id THEN 'no_target'
            WHEN name IS NULL OR urgency NOT IN ('Low', 'Medium', 'High', 'Urgent')
                OR due IS DISTINCT FROM strftime(try_cast(due AS DATE), '%Y-%m-%d') THEN 'bad_value'
            ELSE 'added'
        END AS outcome
    FROM distinct_requests r LEFT JOIN households h ON h.id = r.target_id AND h.unit_id = r.unit_id
    WHERE request_type = 'add_record' AND target_table IN ('tasks', 'callings')
)
SELECT
    request_id, target_table, outcome,
    CASE WHEN outcome = 'added' THEN name END AS title,
    CASE WHEN outcome = 'added' THEN urgency END AS priority,
    CASE WHEN outcome = 'added' AND is_task THEN target_id END AS household_id,
    CASE WHEN outcome = 'added' AND is_task THEN 'Not Started' END AS status,
    CASE WHEN outcome = 'added' AND is_task THEN try_cast(due AS DATE) END AS due_date,
    CASE WHEN outcome = 'added' AND NOT is_task THEN nullif(body ->> 'organization', '') END AS organization
FROM judged
