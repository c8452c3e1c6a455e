SELECT id AS user_id, 'interview' AS capability, unit_id, role, full_name
FROM app_users WHERE can_interview AND role IS NOT NULL
UNION ALL
SELECT id, 'manage_friends', unit_id, role, full_name
FROM app_users WHERE role IN ('bishop', 'bishopric', 'exec_sec', 'ward_clerk')
UNION ALL
SELECT id, 'see_map', unit_id, role, full_name
FROM app_users WHERE role IN ('bishop', 'bishopric', 'exec_sec', 'ward_clerk', 'rs_president', 'eq_president')
