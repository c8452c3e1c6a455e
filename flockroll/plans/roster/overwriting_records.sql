-- uses: latest_diff
SELECT * FROM latest_diff
WHERE action IN ('changed', 'renamed')
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY action, row_no) = 1
