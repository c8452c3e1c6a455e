SELECT
    *,
    CASE
        WHEN role = 'bishop' THEN 1
        WHEN role IN ('rs_president', 'eq_president') THEN 2
        WHEN role IN ('bishopric', 'exec_sec', 'ward_clerk') THEN 3
        WHEN role = 'org_president' THEN 4
        WHEN role = 'ward_council' THEN 5
    END AS user_rank
FROM app_users
WHERE user_rank IS NOT NULL
