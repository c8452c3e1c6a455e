-- uses: write_policy_audit
SELECT
    request_id, r.target_table, target_id AS member_id,
    CASE
        WHEN NOT allowed OR r.verb <> 'insert' THEN 'denied'
        WHEN r.target_table NOT IN ('bishop_notes', 'leadership_notes') THEN 'denied'
        WHEN m.id IS NULL THEN 'no_target'
        WHEN coalesce(new_value, '') = '' THEN 'bad_value'
        ELSE 'added'
    END AS outcome
FROM distinct_requests r
JOIN write_policy_audit USING (request_id)
LEFT JOIN members m ON m.id = r.target_id AND m.unit_id = r.unit_id
WHERE request_type = 'add_note'
