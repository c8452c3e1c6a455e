SELECT unit_id, max(pull_ts) AS pull_ts FROM roster_exports GROUP BY unit_id
