WITH removals AS (
    SELECT DISTINCT source, request_id, unit_id, requested_at, actor_id, target_table, verb, target_id
    FROM (
        SELECT 'app_requests' AS source, * FROM app_requests
        UNION ALL BY NAME SELECT 'form_requests' AS source, * FROM form_requests
    )
    WHERE request_type = 'remove_row'
),
stored (target_table, unit_id, target_id) AS (
    SELECT 'calling_assignments', unit_id, id FROM calling_assignments
    UNION ALL SELECT 'ministering_assignments', unit_id, id FROM ministering_assignments
    UNION ALL SELECT 'bishop_notes', unit_id, id FROM bishop_notes
),
checked AS (
    SELECT
        r.*,
        CASE
            WHEN (
                verb = 'delete'
                AND (
                    target_table IN ('calling_assignments', 'ministering_assignments') AND role IS NOT NULL
                    OR target_table = 'bishop_notes' AND role = 'bishop'
                )
            ) IS NOT TRUE THEN 'denied'
            WHEN stored.target_id IS NULL THEN 'no_target'
        END AS flaw
    FROM removals r
    LEFT JOIN stored USING (target_table, unit_id, target_id)
    LEFT JOIN app_users u ON u.id = r.actor_id AND u.unit_id = r.unit_id
)
SELECT
    source, request_id, target_table, target_id,
    coalesce(flaw, if(row_number() OVER in_turn = 1, 'deleted', 'repeated')) AS outcome
FROM checked
WINDOW in_turn AS (PARTITION BY target_table, target_id, flaw ORDER BY requested_at, request_id, source)
