-- uses: distinct_requests
WITH valid AS (
    SELECT r.*, try_cast(body ->> 'visit_date' AS DATE) AS visit_date, body ->> 'visit_type' AS visit_type
    FROM distinct_requests r LEFT JOIN households h ON h.id = r.target_id AND h.unit_id = r.unit_id
    WHERE request_type = 'add_record' AND target_table = 'visits' AND signed_in
        AND h.id IS NOT DISTINCT FROM target_id
        AND visit_type IN (
            'Home Visit', 'Phone Call', 'Text Message', 'In-Person Meeting', 'Email', 'Sacrament', 'Interview', 'Other'
        )
        AND strftime(visit_date, '%Y-%m-%d') = (body ->> 'visit_date')
),
attendees AS (
    SELECT DISTINCT request_id, id AS attendee_id
    FROM (SELECT request_id, unit_id, unnest(body ->> '$.attendee_ids[*]') AS id FROM valid)
    JOIN members USING (unit_id, id)
)
SELECT
    request_id, unit_id, target_id AS household_id, visit_date, visit_type,
    nullif(body ->> 'visit_title', '') AS visit_title, nullif(body ->> 'summary', '') AS summary,
    actor_id AS recorded_by, requested_at AS created_at, attendee_id
FROM valid LEFT JOIN attendees USING (request_id)
