WITH lines AS (
    SELECT
        a.id, a.unit_id,
        CASE status WHEN 'Accepted' THEN 'sustainings' WHEN 'Sustained' THEN 'set_aparts' ELSE 'releases' END
            AS section,
        status, m.full_name AS member_name, calling_name, organization,
        CASE status
            WHEN 'Accepted' THEN accepted_date
            WHEN 'Sustained' THEN sustained_date
            ELSE coalesce(released_date, timezone('UTC', released_at)::DATE)
        END AS step_date,
        released_at
    FROM calling_assignments a
    LEFT JOIN callings c ON c.id = a.calling_id
    LEFT JOIN members m ON m.id = a.member_id
    WHERE archived_at IS NULL AND status IN ('Accepted', 'Sustained', 'Pending Release', 'Released')
)
SELECT
    id, unit_id, section, row_number() OVER (PARTITION BY unit_id, section ORDER BY step_date, id)::INT AS seq,
    * EXCLUDE (id, unit_id, section)
FROM lines
