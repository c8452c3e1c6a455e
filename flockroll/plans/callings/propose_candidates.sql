-- uses: assignment_requests
SELECT
    a.id, request_id, 'Proposed' AS status, m.id AS member_id, m.household_id,
    CASE
        WHEN proposed_notes <> '' THEN concat(
            nullif(a.notes, '') || E'\n\n', 'From proposal (', strftime(day, '%b %d %Y'), E'):\n', proposed_notes
        )
        ELSE a.notes
    END AS notes,
    requested_at AS updated_at
FROM assignment_requests r
JOIN calling_assignments a ON a.id = r.target_id
JOIN members m ON m.id = r.new_value AND m.unit_id = r.unit_id
WHERE request_type = 'propose_candidate' AND a.status = 'Discussing'
QUALIFY turn = min(turn) OVER (PARTITION BY a.id)
