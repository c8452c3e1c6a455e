-- uses: assignment_requests
WITH choices AS (
    SELECT
        target_id AS id,
        arg_max(choice, turn) FILTER (valid) AS choice,
        count(*) FILTER (NOT valid) AS invalid_requests
    FROM (
        SELECT
            *, coalesce(new_value, '') AS choice,
            choice IN ('bishopric', 'none', '')
                OR regexp_full_match(choice, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') AS valid
        FROM assignment_requests
        WHERE request_type = 'set_interviewer'
    )
    GROUP BY target_id
),
assigned AS (
    SELECT
        id,
        CASE WHEN choice IS NULL THEN interview_assigned_to WHEN len(choice) = 36 THEN lower(choice) END AS person,
        CASE WHEN choice IS NULL THEN interview_assigned_group WHEN choice = 'bishopric' THEN choice END AS team,
        invalid_requests
    FROM calling_assignments JOIN choices USING (id)
)
SELECT
    id, person AS interview_assigned_to, team AS interview_assigned_group, coalesce(team, person, '') AS selection,
    invalid_requests
FROM assigned
