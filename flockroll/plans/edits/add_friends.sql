-- uses: distinct_requests, address_points
WITH judged AS (
    SELECT
        r.*,
        CASE
            WHEN coalesce(actor_role, '') NOT IN ('bishop', 'bishopric', 'exec_sec', 'ward_clerk') THEN 'denied'
            WHEN coalesce(body ->> 'full_name', '') = '' THEN 'bad_payload'
            WHEN target_id IS NOT NULL AND h.id IS NULL THEN 'no_target'
            ELSE 'added'
        END AS outcome,
        if(outcome = 'added', body, NULL) AS person,
        if(target_id IS NULL, person, NULL) AS place
    FROM distinct_requests r LEFT JOIN households h ON h.id = r.target_id AND h.unit_id = r.unit_id
    WHERE request_type = 'add_friend'
),
friends AS (
    SELECT
        request_id, outcome, if(outcome = 'added', target_id, NULL) AS household_id,
        coalesce(nullif(person ->> 'preferred_name', ''), person ->> 'full_name') AS full_name,
        person ->> 'full_name' AS original_full_name,
        nullif(person ->> 'individual_phone', '') AS individual_phone,
        nullif(person ->> 'individual_email', '') AS individual_email,
        nullif(place ->> 'address', '') AS address, nullif(place ->> 'city', '') AS city,
        nullif(place ->> 'state', '') AS state, nullif(place ->> 'zip', '') AS zip
    FROM judged
)
SELECT friends.*, latitude, longitude
FROM friends
LEFT JOIN address_points ON parts = list_transform(
    [address, city, state, zip],
    lambda part: coalesce(trim(regexp_replace(translate(lower(part), '.,', ''), '[ \t\r\n]+', ' ', 'g'), ' '), '')
)
