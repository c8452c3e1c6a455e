-- uses: members_after_import
WITH counted AS (
    SELECT
        h.unit_id, h.household_name, h.stored_id, h.activity_status AS status, h.prior_activity_status AS prior,
        h.updated_at, p.pull_ts, count(m.id) AS eligible,
        count(*) FILTER (m.lcr_last_seen_at >= p.pull_ts - INTERVAL 1 HOUR) AS present
    FROM household_upsert h
    JOIN latest_pulls p USING (unit_id)
    LEFT JOIN (
        FROM members_after_import
        WHERE is_non_member IS NOT TRUE
            AND lcr_status NOT IN ('moved_out', 'deceased', 'on_mission', 'name_removed', 'name_removal_requested')
    ) m ON m.household_id = h.id AND m.unit_id = h.unit_id
    GROUP BY ALL
)
SELECT
    unit_id, household_name, stored_id, eligible, present,
    CASE
        WHEN status = 'Check for Moved Out' THEN if(present > 0, 'restored', 'none')
        ELSE if(eligible > 0 AND present = 0, 'flagged', 'none')
    END AS action,
    CASE action WHEN 'flagged' THEN 'Check for Moved Out' WHEN 'restored' THEN coalesce(prior, 'Active') ELSE status END
        AS activity_status,
    CASE action WHEN 'flagged' THEN coalesce(prior, status) WHEN 'none' THEN prior END AS prior_activity_status,
    if(action = 'none', updated_at, pull_ts) AS updated_at
FROM counted
