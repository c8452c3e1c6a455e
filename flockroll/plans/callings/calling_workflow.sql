-- uses: assignment_requests
WITH RECURSIVE states AS (
    SELECT
        id, unit_id, status, approved_by, approved_date, extended_date, accepted_date, sustained_date, set_apart_date,
        released_date, released_at, released_by, updated_at, 0::BIGINT AS applied, 0::BIGINT AS rejected
    FROM calling_assignments
    UNION ALL
    SELECT
        id, unit_id, coalesce(entered, status),
        if(entered = 'Approved', actor_id, approved_by),
        if(entered = 'Approved', day, approved_date),
        if(entered = 'Extended', day, extended_date),
        if(entered = 'Accepted', day, accepted_date),
        if(entered = 'Sustained', day, sustained_date),
        if(entered = 'Set Apart', day, set_apart_date),
        if(entered = 'Released', day, released_date),
        if(entered = 'Released', requested_at, released_at),
        if(entered = 'Released', actor_id, released_by),
        if(entered IS NULL, updated_at, requested_at),
        applied + (entered IS NOT NULL)::INT,
        rejected + (entered IS NULL)::INT
    FROM (
        SELECT
            s.*, actor_id, requested_at, day,
            CASE WHEN list_contains(CASE status
                WHEN 'Discussing' THEN ['Proposed', 'Withdrawn']
                WHEN 'Proposed' THEN ['Approved', 'On Hold', 'Declined', 'Withdrawn']
                WHEN 'Approved' THEN ['Extended', 'On Hold', 'Declined', 'Withdrawn']
                WHEN 'Extended' THEN ['Accepted', 'On Hold', 'Declined', 'Withdrawn']
                WHEN 'Accepted' THEN ['Sustained', 'On Hold', 'Declined', 'Withdrawn']
                WHEN 'Sustained' THEN ['Set Apart']
                WHEN 'Set Apart' THEN ['Active']
                WHEN 'Active' THEN ['Pending Release', 'Released']
                WHEN 'Pending Release' THEN ['Released']
                WHEN 'On Hold' THEN ['Proposed', 'Approved']
            END, new_value) THEN new_value END AS entered
        FROM states s JOIN assignment_requests r ON r.target_id = s.id AND r.step = applied + rejected + 1
        WHERE request_type = 'move_calling'
    )
)
SELECT * FROM states QUALIFY applied + rejected = max(applied + rejected) OVER (PARTITION BY id)
