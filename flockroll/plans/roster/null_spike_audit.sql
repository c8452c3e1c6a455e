-- uses: members_after_import
WITH states AS (
    SELECT *, 'before' AS moment FROM members
    UNION ALL BY NAME SELECT *, 'after' AS moment FROM members_after_import
    UNION ALL BY NAME SELECT unit_id FROM latest_pulls
),
cells AS (
    UNPIVOT (
        SELECT unit_id, moment, COLUMNS(* EXCLUDE (
            id, unit_id, household_id, full_name, original_full_name, lcr_status, lcr_last_seen_at, is_non_member,
            latitude, longitude, updated_at, notes, origin, moment
        )) IS NULL
        FROM states
        WHERE is_non_member IS NOT TRUE
    ) ON COLUMNS(* EXCLUDE (unit_id, moment)) INTO NAME field_name VALUE is_null
)
SELECT
    unit_id, field_name,
    count(*) FILTER (moment = 'before') AS members_before,
    count(*) FILTER (moment = 'before' AND is_null) AS nulls_before,
    count(*) FILTER (moment = 'after') AS members_after,
    count(*) FILTER (moment = 'after' AND is_null) AS nulls_after,
    nulls_after - nulls_before AS rise
FROM cells SEMI JOIN latest_pulls USING (unit_id)
GROUP BY unit_id, field_name
