SELECT
    *, row_number() OVER in_time AS pull_no, lag(pull_ts) OVER in_time AS previous_pull_ts,
    lead(pull_ts) OVER in_time AS next_pull_ts
FROM (SELECT DISTINCT unit_id, pull_ts FROM roster_exports)
WINDOW in_time AS (PARTITION BY unit_id ORDER BY pull_ts)
