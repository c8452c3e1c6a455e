-- uses: distinct_requests
WITH checked AS (
    SELECT
        r.*,
        CASE
            WHEN coalesce(actor_role, '')
                NOT IN ('bishop', 'rs_president', 'eq_president', 'bishopric', 'exec_sec', 'ward_clerk') THEN 'denied'
            WHEN a.id IS NULL THEN 'no_target'
            WHEN coalesce(new_value, '') NOT IN ('archive', 'unarchive') THEN 'bad_value'
            WHEN status NOT IN ('Withdrawn', 'Declined', 'Discussing') THEN 'bad_status'
        END AS flaw
    FROM distinct_requests r LEFT JOIN calling_assignments a ON a.id = r.target_id AND a.unit_id = r.unit_id
    WHERE request_type = 'archive_calling'
)
SELECT
    request_id, target_id,
    coalesce(flaw, if(turn = max(turn) OVER (PARTITION BY target_id, flaw), 'applied', 'superseded')) AS outcome,
    CASE WHEN outcome = 'applied' AND new_value = 'archive' THEN requested_at END AS archived_at,
    CASE WHEN outcome = 'applied' AND new_value = 'archive' THEN actor_id END AS archived_by
FROM checked
