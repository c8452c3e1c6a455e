-- uses: distinct_requests
WITH checked AS (
    SELECT
        r.*, (SELECT count(*) FROM calling_assignments WHERE released_by = target_id) AS releases,
        CASE
            WHEN actor_role IS DISTINCT FROM 'bishop' THEN 'denied'
            WHEN target_id = actor_id THEN 'self'
            WHEN u.id IS NULL THEN 'no_target'
        END AS flaw
    FROM distinct_requests r LEFT JOIN app_users u ON u.id = r.target_id AND u.unit_id = r.unit_id
    WHERE request_type = 'delete_user'
)
SELECT
    request_id, target_id,
    coalesce(flaw, if(turn = min(turn) OVER (PARTITION BY target_id, flaw), 'deleted', 'repeated')) AS outcome,
    if(outcome = 'deleted', releases, 0) AS releases_cleared
FROM checked
