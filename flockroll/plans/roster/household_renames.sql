-- uses: household_overlap
WITH claims AS (
    SELECT * FROM household_overlap
    WHERE is_candidate
    QUALIFY row_number() OVER (PARTITION BY unit_id, incoming_name ORDER BY overlap_count DESC, stored_name) = 1
)
SELECT
    household_id, unit_id, stored_name AS old_name, incoming_name AS new_name, overlap_count, incoming_size,
    EXISTS (FROM latest_records r WHERE r.unit_id = c.unit_id AND r.household_name = c.stored_name) AS looks_like_split
FROM claims c
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY overlap_count DESC, incoming_name) = 1
