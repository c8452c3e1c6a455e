-- uses: valid_contact_edits
SELECT
    target_id AS member_id, field_name, request_id, requested_at, nullif(written, '') AS current_value,
    count(*) OVER field AS edit_count, written <> stored AS differs
FROM valid_contact_edits
WINDOW field AS (PARTITION BY target_id, field_name)
QUALIFY turn = max(turn) OVER field
