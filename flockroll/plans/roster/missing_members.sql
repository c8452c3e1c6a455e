-- uses: latest_diff, expected_members, status_vocabularies
SELECT
    id, unit_id, full_name, household_id, lcr_status, lcr_last_seen_at,
    row_number() OVER (
        PARTITION BY unit_id
        ORDER BY list_position((SELECT member_statuses FROM status_vocabularies), lcr_status), full_name, id
    )::INT AS seq
FROM expected_members m JOIN latest_pulls USING (unit_id)
WHERE (lcr_last_seen_at IS NULL OR lcr_last_seen_at < pull_ts - INTERVAL 1 HOUR)
    AND NOT EXISTS (FROM latest_diff WHERE member_id = m.id)
