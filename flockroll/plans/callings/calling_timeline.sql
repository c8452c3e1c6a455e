WITH steps AS (
    SELECT
        *, unnest(range(6)) AS place,
        unnest(['Approved', 'Extended', 'Accepted', 'Sustained', 'Set Apart', 'Released']) AS step,
        unnest([approved_date, extended_date, accepted_date, sustained_date, set_apart_date, released_date])
            AS step_date
    FROM calling_assignments
)
SELECT
    s.id AS assignment_id, s.unit_id, calling_name, full_name AS member_name, (row_number() OVER in_order)::INT AS seq,
    step, step_date, (step_date - lag(step_date) OVER in_order)::INT AS days_since_previous
FROM steps s
LEFT JOIN callings c ON c.id = s.calling_id
LEFT JOIN members m ON m.id = s.member_id
WHERE step_date IS NOT NULL
WINDOW in_order AS (PARTITION BY s.id ORDER BY place)
