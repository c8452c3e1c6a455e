-- uses: latest_records, roster_diff
SELECT r.*, d.member_id, d.action FROM latest_records r JOIN roster_diff d USING (unit_id, pull_ts, row_no)
