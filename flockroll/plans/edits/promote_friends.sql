-- uses: distinct_requests
WITH checked AS (
    SELECT
        r.*, coalesce(nullif(new_value, ''), m.full_name) AS wanted, m.address, m.city, m.state, m.zip,
        CASE
            WHEN coalesce(actor_role, '') NOT IN ('bishop', 'bishopric', 'exec_sec', 'ward_clerk') THEN 'denied'
            WHEN m.is_non_member IS NOT TRUE OR m.household_id IS NOT NULL THEN 'not_eligible'
        END AS flaw
    FROM distinct_requests r LEFT JOIN members m ON m.id = r.target_id AND m.unit_id = r.unit_id
    WHERE request_type = 'promote_friend'
),
once AS (
    SELECT
        * REPLACE (coalesce(flaw, if(turn > min(turn) OVER (PARTITION BY target_id, flaw), 'repeated', NULL)) AS flaw)
    FROM checked
),
judged AS (
    SELECT
        *,
        coalesce(flaw, CASE
            WHEN turn > min(turn) OVER (PARTITION BY unit_id, wanted, flaw) THEN 'name_taken'
            WHEN EXISTS (FROM households h WHERE h.unit_id = once.unit_id AND household_name = wanted) THEN 'name_taken'
            ELSE 'created'
        END) AS outcome
    FROM once
)
SELECT request_id, target_id, outcome, created.* EXCLUDE (request_id)
FROM judged
LEFT JOIN (
    SELECT request_id, wanted AS household_name, address, city, state, zip, 'Unknown' AS activity_status
    FROM judged
    WHERE outcome = 'created'
) created USING (request_id)
