SELECT
    id,
    concat_ws('|', UNPACK(coalesce(COLUMNS(* EXCLUDE (
        id, unit_id, household_id, full_name, original_full_name, lcr_status, lcr_last_seen_at, is_non_member,
        latitude, longitude, updated_at, notes
    ))::VARCHAR, ''))) AS field_text
FROM members
