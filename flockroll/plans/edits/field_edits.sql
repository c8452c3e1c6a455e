-- uses: distinct_requests, status_vocabularies
WITH stored (field, unit_id, target_id, value, allowed) AS (
    SELECT
        'members.lcr_status', unit_id, id, lcr_status,
        if(is_non_member, [], (SELECT member_statuses FROM status_vocabularies))
    FROM members
    UNION ALL SELECT 'members.notes', unit_id, id, notes, NULL FROM members
    UNION ALL
    SELECT
        'households.activity_status', unit_id, id, activity_status,
        (SELECT household_statuses[:7] FROM status_vocabularies)
    FROM households
    UNION ALL SELECT 'households.address', unit_id, id, address, NULL FROM households
    UNION ALL SELECT 'households.city', unit_id, id, city, NULL FROM households
    UNION ALL SELECT 'households.state', unit_id, id, state, NULL FROM households
    UNION ALL SELECT 'households.zip', unit_id, id, zip, NULL FROM households
    UNION ALL
    SELECT 'tasks.status', unit_id, id, status, ['Not Started', 'In Progress', 'Completed', 'Abandoned'] FROM tasks
    UNION ALL
    SELECT 'member_contact_changes.synced_to_lcr', unit_id, id, synced_to_lcr::VARCHAR, ['true']
    FROM member_contact_changes
    UNION ALL SELECT 'profiles.full_name', unit_id, id, full_name, NULL FROM app_users WHERE role IS NOT NULL
),
checked AS (
    SELECT
        *,
        CASE
            WHEN field NOT IN (
                'members.lcr_status', 'members.notes', 'households.activity_status', 'households.address',
                'households.city', 'households.state', 'households.zip', 'tasks.status',
                'member_contact_changes.synced_to_lcr', 'profiles.full_name'
            ) THEN 'bad_field'
            WHEN stored.target_id IS NULL THEN 'no_target'
            WHEN allowed IS NOT NULL AND list_contains(allowed, new_value) IS NOT TRUE THEN 'bad_value'
        END AS flaw
    FROM (SELECT *, concat(target_table, '.', field_name) AS field FROM distinct_requests)
    LEFT JOIN stored USING (field, unit_id, target_id)
    WHERE request_type = 'edit_field'
)
SELECT
    request_id, target_table, target_id, field_name,
    coalesce(flaw, if(turn = max(turn) OVER (PARTITION BY field, target_id, flaw), 'applied', 'superseded')) AS outcome,
    CASE WHEN outcome = 'applied' THEN value END AS old_value,
    CASE WHEN outcome = 'applied' THEN new_value END AS written_value
FROM checked
