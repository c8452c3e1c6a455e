-- uses: latest_records
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY unit_id, household_name) AS incoming_size FROM latest_records
),
pairs AS (
    SELECT
        r.unit_id, r.household_name AS incoming_name, h.id AS household_id, h.household_name AS stored_name,
        count(*) AS overlap_count, r.incoming_size
    FROM sized r
    JOIN members m ON m.unit_id = r.unit_id AND coalesce(m.original_full_name, m.full_name) = r.full_name
    JOIN households h ON h.id = m.household_id AND h.unit_id = m.unit_id
    WHERE m.is_non_member IS NOT TRUE
    GROUP BY ALL
)
SELECT
    *,
    overlap_count / incoming_size AS overlap_share,
    2 * overlap_count >= incoming_size
        AND NOT EXISTS (FROM households h WHERE h.unit_id = p.unit_id AND h.household_name = p.incoming_name)
        AS is_candidate
FROM pairs p
