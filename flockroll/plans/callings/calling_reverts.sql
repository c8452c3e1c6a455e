-- uses: assignment_requests
WITH RECURSIVE states AS (
    SELECT
        id, status, member_id, household_id, notes, proposed_notes, approved_by, approved_date, extended_date,
        accepted_date, interview_assigned_to, interview_assigned_group, interview_date, updated_at,
        0::BIGINT AS applied, 0::BIGINT AS handled
    FROM calling_assignments
    UNION ALL
    SELECT
        id, if(soft OR hard, new_value, status), if(hard, NULL, member_id), if(hard, NULL, household_id), notes,
        if(hard, NULL, proposed_notes), if(soft OR hard, NULL, approved_by), if(soft OR hard, NULL, approved_date),
        if(hard OR soft AND status <> 'Approved', NULL, extended_date),
        if(hard OR soft AND status = 'Accepted', NULL, accepted_date),
        if(hard, NULL, interview_assigned_to), if(hard, NULL, interview_assigned_group), if(hard, NULL, interview_date),
        if(soft OR hard, requested_at, updated_at), if(soft OR hard, applied + 1, applied), handled + 1
    FROM (
        SELECT
            s.*, new_value, requested_at,
            new_value = 'Proposed' AND status IN ('Approved', 'Extended', 'Accepted') AS soft,
            new_value = 'Discussing'
                AND status IN ('Proposed', 'Approved', 'Extended', 'Accepted', 'On Hold', 'Withdrawn', 'Declined')
                AS hard
        FROM states s JOIN assignment_requests r ON r.target_id = s.id AND r.step = handled + 1
        WHERE request_type = 'revert_calling'
    )
)
SELECT * EXCLUDE (handled) FROM states WHERE applied > 0 QUALIFY handled = max(handled) OVER (PARTITION BY id)
