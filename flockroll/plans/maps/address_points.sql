SELECT
    entry_id, latitude, longitude,
    list_transform(
        [address, city, state, zip],
        lambda part: coalesce(trim(regexp_replace(translate(lower(part), '.,', ''), '[ \t\r\n]+', ' ', 'g'), ' '), '')
    ) AS parts
FROM gazetteer
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT list_contains(parts, '')
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY parts)
