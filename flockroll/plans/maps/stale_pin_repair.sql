-- uses: household_map, address_points
SELECT
    pin_id AS id, unit_id, entry_id, h.latitude AS old_latitude, h.longitude AS old_longitude, p.latitude, p.longitude,
    CASE WHEN drawable THEN 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(p.latitude - h.latitude) / 2) ** 2
        + cos(radians(h.latitude)) * cos(radians(p.latitude)) * sin(radians(p.longitude - h.longitude) / 2) ** 2
    ))) END AS moved_m
FROM household_map h
JOIN address_points p ON parts = list_transform(
    [address, city, state, zip],
    lambda part: coalesce(trim(regexp_replace(translate(lower(part), '.,', ''), '[ \t\r\n]+', ' ', 'g'), ' '), '')
)
WHERE NOT is_friend AND (NOT drawable OR moved_m > 100)
    AND p.latitude <> 0 AND p.longitude <> 0 AND abs(p.latitude) <= 90 AND abs(p.longitude) <= 180
