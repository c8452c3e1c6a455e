-- uses: address_points
SELECT entity, id, unit_id, entry_id, p.latitude, p.longitude
FROM (
    SELECT 'household' AS entity, * FROM households
    UNION ALL BY NAME
    SELECT 'friend' AS entity, * FROM members WHERE is_non_member
) e
LEFT JOIN address_points p ON parts = list_transform(
    [address, city, state, zip],
    lambda part: coalesce(trim(regexp_replace(translate(lower(part), '.,', ''), '[ \t\r\n]+', ' ', 'g'), ' '), '')
)
WHERE e.latitude IS NULL OR e.longitude IS NULL
