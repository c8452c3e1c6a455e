WITH names AS (
    SELECT id AS member_id, unnest(string_split(callings, ',')) AS name, 'upstream_only' AS side FROM members
    UNION ALL
    SELECT member_id, calling_name, 'app_only'
    FROM calling_assignments a JOIN callings c ON c.id = a.calling_id
    WHERE status = 'Active'
)
SELECT
    member_id, trim(name, ' ') AS calling_name, unit_id, full_name,
    if(min(side) = max(side), min(side), 'both') AS found_in
FROM names JOIN members ON id = member_id
WHERE is_non_member IS NOT TRUE AND calling_name <> ''
GROUP BY ALL
