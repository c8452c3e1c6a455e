-- uses: valid_contact_edits
SELECT
    request_id, unit_id, target_id AS member_id, field_name, nullif(replaced, '') AS old_value,
    nullif(written, '') AS new_value, actor_id AS changed_by, requested_at AS changed_at, false AS synced_to_lcr
FROM (
    SELECT *, coalesce(lag(written) OVER (PARTITION BY target_id, field_name ORDER BY turn), stored) AS replaced
    FROM valid_contact_edits
)
WHERE replaced <> written AND is_non_member IS NOT TRUE
