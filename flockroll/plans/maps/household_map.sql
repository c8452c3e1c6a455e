WITH pins AS (
    SELECT
        id AS pin_id, unit_id, household_name AS name, address, city, state, zip,
        if(activity_status <> '', activity_status, 'Unknown') AS status, false AS is_friend, latitude, longitude,
        (SELECT max(visit_date) FROM visits WHERE household_id = h.id) AS last_visit_date
    FROM households h
    UNION ALL
    SELECT 'friend-' || id, unit_id, full_name, address, city, state, zip, 'Friend', true, latitude, longitude, NULL
    FROM members
    WHERE is_non_member
)
SELECT
    *, (DATE '2026-07-01' - last_visit_date)::INT AS days_since,
    CASE WHEN days_since > 90 THEN 'overdue' WHEN days_since > 30 THEN 'aging' WHEN days_since <= 30 THEN 'recent'
        ELSE 'none' END AS band,
    coalesce(strftime(last_visit_date, '%b %-d, %Y'), 'No visits recorded') AS visit_label,
    latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180 AS drawable
FROM pins
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
