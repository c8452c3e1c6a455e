-- uses: moveout_flags
WITH texts AS (
    SELECT
        id,
        concat_ws('|', UNPACK(coalesce(COLUMNS(* EXCLUDE (
            id, unit_id, household_id, full_name, original_full_name, lcr_status, lcr_last_seen_at, is_non_member,
            latitude, longitude, updated_at, notes, origin
        ))::VARCHAR, ''))) AS field_text
    FROM members_after_import
)
SELECT
    m.unit_id, m.origin, m.id, m.full_name, m.original_full_name, h.household_name,
    if(f.action IS NULL, h.activity_status, f.activity_status) AS activity_status,
    m.lcr_status, m.is_non_member, m.lcr_last_seen_at, m.updated_at,
    md5(t.field_text || '|' || coalesce(h.household_name, '')) AS fingerprint
FROM members_after_import m
JOIN texts t ON t.id = m.id
LEFT JOIN household_upsert h ON h.id = m.household_id AND h.unit_id = m.unit_id
LEFT JOIN moveout_flags f ON f.unit_id = h.unit_id AND f.household_name = h.household_name
