-- uses: overwriting_records
WITH stored AS (
    UNPIVOT (
        SELECT id AS member_id, coalesce(COLUMNS(* EXCLUDE (
            id, unit_id, household_id, full_name, original_full_name, lcr_status, lcr_last_seen_at, is_non_member,
            latitude, longitude, updated_at, notes
        ))::VARCHAR, '')
        FROM members
    ) ON COLUMNS(* EXCLUDE (member_id)) INTO NAME field_name VALUE old_text
),
incoming AS (
    UNPIVOT (
        SELECT member_id, coalesce(COLUMNS(* EXCLUDE (member_id))::VARCHAR, '') FROM overwriting_records
    ) ON COLUMNS(* EXCLUDE (member_id)) INTO NAME field_name VALUE new_text
)
SELECT
    member_id, field_name, unit_id, row_no, action, nullif(old_text, '') AS old_value, nullif(new_text, '') AS new_value
FROM stored JOIN incoming USING (member_id, field_name) JOIN overwriting_records USING (member_id)
WHERE old_text <> new_text
