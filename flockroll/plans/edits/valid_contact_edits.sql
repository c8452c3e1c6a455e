-- uses: distinct_requests
SELECT
    r.*, m.is_non_member, coalesce(new_value, '') AS written,
    CASE field_name
        WHEN 'individual_phone' THEN coalesce(m.individual_phone, '')
        WHEN 'individual_email' THEN coalesce(m.individual_email, '')
        WHEN 'address' THEN coalesce(m.address, '')
        WHEN 'city' THEN coalesce(m.city, '')
        WHEN 'state' THEN coalesce(m.state, '')
        WHEN 'zip' THEN coalesce(m.zip, '')
    END AS stored
FROM distinct_requests r JOIN members m ON m.id = r.target_id AND m.unit_id = r.unit_id
WHERE request_type = 'edit_contact' AND stored IS NOT NULL
