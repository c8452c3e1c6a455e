-- uses: latest_diff
SELECT
    unit_id, pull_ts,
    count(*) AS rows_read,
    count(*) - count(action) AS rows_dropped,
    count(action) AS records,
    count(*) FILTER (action = 'unchanged') AS unchanged_records,
    count(*) FILTER (action = 'changed') AS changed_records,
    count(*) FILTER (action = 'renamed') AS renamed_records,
    count(*) FILTER (action = 'new') AS new_records,
    count(DISTINCT member_id) FILTER (action = 'changed') AS updated_members,
    count(DISTINCT member_id) FILTER (action = 'renamed') AS renamed_members,
    count(DISTINCT member_id) AS present_members
FROM (SELECT DISTINCT unit_id, pull_ts, row_no FROM roster_exports JOIN latest_pulls USING (unit_id, pull_ts))
LEFT JOIN latest_diff USING (unit_id, pull_ts, row_no)
GROUP BY unit_id, pull_ts
