-- uses: moveout_flags
WITH renames AS (
    SELECT
        unit_id, list(old_name ORDER BY new_name) AS renamed_from, list(new_name ORDER BY new_name) AS renamed_to
    FROM household_renames
    GROUP BY unit_id
),
flags AS (
    SELECT
        unit_id,
        list(household_name ORDER BY household_name) FILTER (action = 'flagged') AS flagged_households,
        list(household_name ORDER BY household_name) FILTER (action = 'restored') AS restored_households
    FROM moveout_flags
    GROUP BY unit_id
)
SELECT
    unit_id, pull_ts, coalesce(len(renamed_to), 0) AS renamed_count, renamed_from, renamed_to,
    coalesce(len(flagged_households), 0) AS flagged_count, flagged_households,
    coalesce(len(restored_households), 0) AS restored_count, restored_households
FROM latest_pulls LEFT JOIN renames USING (unit_id) LEFT JOIN flags USING (unit_id)
