SELECT
    v.id AS visit_id,
    regexp_replace(md5('follow-up task|' || v.id), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS id,
    unit_id,
    'Follow-up: ' || CASE WHEN visit_title <> '' THEN visit_title WHEN visit_type <> '' THEN visit_type ELSE 'Visit' END
        AS task_title,
    'Visit Follow-up' AS source, 'Not Started' AS status, follow_up_description AS description, household_id, member_id,
    assigned_to,
    CASE WHEN private_to_bishop THEN 1 WHEN sensitivity = 'bishop_only' THEN 1 ELSE permission_level END
        AS permission_level
FROM visits v
WHERE follow_up_required AND NOT EXISTS (FROM tasks t WHERE t.visit_id = v.id)
