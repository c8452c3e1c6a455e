-- uses: numbered_pulls
WITH listings AS (
    SELECT DISTINCT unit_id, full_name, pull_ts, pull_ts AS listed_at FROM roster_exports WHERE full_name <> ''
),
checks AS (
    SELECT *, max(listed_at) OVER in_time AS seen_at, pull_ts > seen_at + INTERVAL 1 HOUR AS is_missing
    FROM (SELECT DISTINCT unit_id, full_name FROM listings)
    JOIN numbered_pulls USING (unit_id)
    LEFT JOIN listings USING (unit_id, full_name, pull_ts)
    WINDOW in_time AS (PARTITION BY unit_id, full_name ORDER BY pull_ts)
)
SELECT
    unit_id, full_name, pull_ts, if(is_missing, 'missing', 'restored') AS event,
    lag(seen_at) OVER in_time AS last_seen_at
FROM checks
WINDOW in_time AS (PARTITION BY unit_id, full_name ORDER BY pull_ts)
QUALIFY is_missing <> lag(is_missing) OVER in_time
