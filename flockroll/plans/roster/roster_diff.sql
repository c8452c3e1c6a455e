-- uses: roster_normalize, member_snapshot
WITH looked_up AS (
    SELECT
        unit_id, pull_ts, row_no, full_name, fingerprint,
        (SELECT max(id) FROM member_snapshot s WHERE s.unit_id = r.unit_id AND s.match_full_name = r.full_name)
            AS by_name,
        (
            SELECT max(id) FROM member_snapshot s
            WHERE s.unit_id = r.unit_id AND s.household_name = r.household_name
                AND s.preferred_name IS NOT DISTINCT FROM r.preferred_name
        ) AS by_household
    FROM roster_normalize r
)
SELECT
    r.unit_id, pull_ts, row_no, full_name, s.id AS member_id,
    CASE WHEN by_name IS NOT NULL THEN 1 WHEN by_household IS NOT NULL THEN 2 END AS match_pass,
    CASE
        WHEN s.id IS NULL THEN 'new'
        WHEN by_name IS NULL THEN 'renamed'
        WHEN s.fingerprint = r.fingerprint THEN 'unchanged'
        ELSE 'changed'
    END AS action,
    count(s.id) OVER (PARTITION BY r.unit_id, pull_ts, s.id) > 1 AS ambiguous
FROM looked_up r
LEFT JOIN member_snapshot s ON s.id = coalesce(by_name, by_household)
