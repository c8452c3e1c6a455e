-- uses: assignment_requests
WITH candidates AS (
    SELECT DISTINCT request_id, id, household_id
    FROM (SELECT request_id, unit_id, unnest(candidate_ids) AS id FROM assignment_requests)
    JOIN members USING (unit_id, id)
)
SELECT
    regexp_replace(
        md5(concat_ws('|', 'replacement', request_id, c.id)), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'
    ) AS id,
    request_id, r.unit_id, calling_id, if(c.id IS NULL, 'Discussing', 'Proposed') AS status, c.id AS member_id,
    c.household_id, a.member_id AS releasing_member_id, holder.full_name AS releasing_member_name, new_value AS notes,
    requested_at AS updated_at
FROM assignment_requests r
JOIN calling_assignments a ON a.id = r.target_id
LEFT JOIN members holder ON holder.id = a.member_id
LEFT JOIN candidates c USING (request_id)
WHERE request_type = 'open_replacement' AND a.status = 'Active' AND a.member_id IS NOT NULL
