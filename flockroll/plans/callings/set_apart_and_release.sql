-- uses: assignment_requests
WITH accepted AS (
    SELECT a.*, request_id, requested_at, actor_id, new_value, day, turn
    FROM assignment_requests r JOIN calling_assignments a ON a.id = r.target_id
    WHERE request_type = 'set_apart' AND status = 'Sustained'
    QUALIFY turn = min(turn) OVER (PARTITION BY a.id)
)
SELECT
    id, request_id, calling_id, member_id, 'Set Apart' AS status, day AS set_apart_date, released_date, released_at,
    released_by, requested_at AS updated_at
FROM accepted
UNION ALL
SELECT
    a.id, request_id, a.calling_id, a.member_id, 'Released', a.set_apart_date, day, requested_at,
    actor_id, requested_at
FROM accepted r
JOIN calling_assignments a
    ON a.unit_id = r.unit_id AND a.calling_id = r.calling_id AND a.member_id = r.releasing_member_id
WHERE new_value = 'release' AND a.status = 'Active'
QUALIFY turn = min(turn) OVER (PARTITION BY a.id)
