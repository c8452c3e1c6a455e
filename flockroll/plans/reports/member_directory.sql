-- uses: status_vocabularies
SELECT
    id, unit_id, row_number() OVER (PARTITION BY unit_id ORDER BY full_name, id)::INT AS seq, full_name,
    CASE WHEN original_full_name NOT IN ('', full_name) THEN original_full_name END AS subtitle,
    individual_phone, individual_email,
    [
        'Active', 'Active - Ready to Serve', 'Active - Serving', 'Active - Hold', 'Less-Active',
        'Not Active - Contact OK', 'Unknown', 'Do NOT Contact', 'Do NOT Contact - Hostile', 'Check for Moved Out',
        'Moved Out', 'Deceased', 'On Mission', 'Name Removed', 'Name Removal Requested'
    ][list_position((SELECT member_statuses FROM status_vocabularies), lcr_status)] AS status_label,
    is_non_member IS TRUE AS is_friend
FROM members
