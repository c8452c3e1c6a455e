SELECT
    c.id, c.unit_id, c.member_id, m.full_name, c.field_name, c.old_value, c.new_value, c.changed_at,
    row_number() OVER (PARTITION BY c.unit_id ORDER BY c.changed_at, c.id)::INT AS seq
FROM member_contact_changes c JOIN members m ON m.id = c.member_id
WHERE NOT c.synced_to_lcr AND m.is_non_member IS NOT TRUE
