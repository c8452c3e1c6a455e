SELECT
    b.id AS viewer_id, u.id AS user_id,
    row_number() OVER (PARTITION BY b.id ORDER BY u.created_at DESC NULLS FIRST, u.id)::INT AS seq,
    u.email, u.created_at, u.last_sign_in_at, coalesce(u.role, 'none') AS role, u.full_name
FROM app_users b JOIN app_users u USING (unit_id)
WHERE b.role = 'bishop'
