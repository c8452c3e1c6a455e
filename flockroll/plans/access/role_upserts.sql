-- uses: distinct_requests
WITH given AS (
    SELECT
        unit_id, target_id AS id, arg_max(new_value, turn) AS new_role, arg_max(body ->> 'full_name', turn) AS new_name
    FROM distinct_requests
    WHERE request_type = 'set_role' AND actor_role = 'bishop'
        AND new_value IN ('bishop', 'bishopric', 'org_president', 'ward_council')
    GROUP BY ALL
)
SELECT
    id, unit_id, coalesce(new_role, u.role) AS role, coalesce(new_name, full_name) AS full_name,
    CASE WHEN new_role IS NULL THEN 'none' WHEN u.role IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM app_users u LEFT JOIN given USING (unit_id, id)
