-- uses: member_field_texts
SELECT
    m.id, m.unit_id, coalesce(m.original_full_name, m.full_name) AS match_full_name, m.preferred_name,
    h.household_name, md5(t.field_text || '|' || coalesce(h.household_name, '')) AS fingerprint
FROM members m
JOIN member_field_texts t ON t.id = m.id
LEFT JOIN households h ON h.id = m.household_id AND h.unit_id = m.unit_id
WHERE m.is_non_member IS NOT TRUE
