SELECT
    r.*, row_number() OVER (ORDER BY requested_at, request_id) AS turn, timezone('UTC', requested_at)::DATE AS day,
    u.id IS NOT NULL AS signed_in, u.role AS actor_role,
    CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END::JSON AS body
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM app_requests) r
LEFT JOIN app_users u ON u.id = r.actor_id AND u.unit_id = r.unit_id
