-- uses: roster_normalize
SELECT * FROM roster_normalize QUALIFY row_no = min(row_no) OVER (PARTITION BY unit_id, pull_ts, full_name)
