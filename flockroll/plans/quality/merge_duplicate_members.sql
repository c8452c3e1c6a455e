-- uses: distinct_requests
WITH RECURSIVE links AS (
    SELECT d.id, arg_max(k.id, turn) AS next_id
    FROM distinct_requests r
    JOIN members d ON d.id = r.target_id AND d.unit_id = r.unit_id
    JOIN members k ON k.id = r.new_value AND k.unit_id = r.unit_id
    WHERE request_type = 'merge_member' AND d.id <> k.id
    GROUP BY d.id
),
family (survivor_id, id) AS (
    SELECT id, id FROM members ANTI JOIN links USING (id)
    UNION ALL
    SELECT survivor_id, links.id FROM family JOIN links ON links.next_id = family.id
),
history AS (
    SELECT
        survivor_id, m.id, coalesce(original_full_name, full_name) AS match_key, lcr_last_seen_at,
        (SELECT count(*) FROM visits WHERE member_id = m.id) AS visits,
        (SELECT count(*) FROM tasks WHERE member_id = m.id) AS tasks,
        (SELECT count(*) FROM calling_assignments WHERE member_id = m.id) AS assignments,
        (SELECT count(*) FROM member_contact_changes WHERE member_id = m.id) AS changes
    FROM family JOIN members m USING (id)
)
SELECT
    s.id, s.unit_id, first(match_key ORDER BY h.lcr_last_seen_at DESC NULLS LAST, h.id DESC) AS match_key,
    max(h.lcr_last_seen_at) AS lcr_last_seen_at, s.lcr_status, count(*) - 1 AS absorbed,
    sum(visits)::BIGINT AS visit_count, sum(tasks)::BIGINT AS task_count,
    sum(assignments)::BIGINT AS assignment_count, sum(changes)::BIGINT AS change_count
FROM members s JOIN history h ON h.survivor_id = s.id
GROUP BY s.id, s.unit_id, s.lcr_status
