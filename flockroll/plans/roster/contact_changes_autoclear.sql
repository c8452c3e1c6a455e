-- uses: members_after_import
SELECT
    c.id, c.unit_id, c.member_id, c.field_name,
    (p.pull_ts IS NOT NULL AND m.id IS NOT NULL AND NOT c.synced_to_lcr
    AND coalesce(c.new_value, '') = CASE c.field_name
        WHEN 'individual_phone' THEN coalesce(m.individual_phone, '')
        WHEN 'individual_email' THEN coalesce(m.individual_email, '')
        WHEN 'address' THEN coalesce(m.address, '')
        WHEN 'city' THEN coalesce(m.city, '')
        WHEN 'state' THEN coalesce(m.state, '')
        WHEN 'zip' THEN coalesce(m.zip, '')
    END) IS TRUE AS closed_now,
    if(closed_now, true, c.synced_to_lcr) AS synced_to_lcr,
    if(closed_now, p.pull_ts, c.synced_at) AS synced_at,
    if(closed_now, 'lcr-import', c.synced_by) AS synced_by
FROM member_contact_changes c
LEFT JOIN latest_pulls p ON p.unit_id = c.unit_id
LEFT JOIN members_after_import m ON m.id = c.member_id AND m.unit_id = c.unit_id
