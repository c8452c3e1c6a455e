WITH serving AS (
    SELECT member_id, calling_name, organization
    FROM calling_assignments a JOIN callings c ON c.id = a.calling_id
    WHERE status = 'Active'
),
hits AS (
    SELECT 1 AS search_id, * FROM members WHERE contains(lower(full_name), 'ar')
    UNION ALL
    SELECT 2, * FROM members
    WHERE lcr_status IN ('active_ready_to_serve', 'less_active') AND contains(lower(individual_email), '@post.')
    UNION ALL
    SELECT 3, * FROM members
    WHERE id IN (SELECT member_id FROM serving WHERE organization IN ('Primary', 'Young Women'))
    UNION ALL
    SELECT 4, * FROM members
    WHERE contains(lower(full_name), 'el') AND lcr_status IN ('active', 'active_serving', 'unknown')
        AND id IN (
            SELECT member_id FROM serving WHERE calling_name IN ('Primary Lesson Leader', 'Relief Society President')
        )
    UNION ALL
    SELECT 5, * FROM members WHERE contains(individual_phone, '+1 ')
)
SELECT search_id, id, unit_id, full_name, lcr_status FROM hits
