-- uses: address_points, address_words
WITH last_edits AS (
    SELECT unit_id, target_id AS id, field_name, new_value, requested_at
    FROM app_requests
    WHERE request_type = 'edit_field' AND target_table = 'households'
        AND field_name IN ('address', 'city', 'state', 'zip')
    QUALIFY row_number() OVER (PARTITION BY unit_id, id, field_name ORDER BY requested_at DESC, request_id DESC) = 1
),
edited AS (
    SELECT
        h.* REPLACE (
            if(map_contains(form, 'address'), form['address'], address) AS address,
            if(map_contains(form, 'city'), form['city'], city) AS city,
            if(map_contains(form, 'state'), form['state'], state) AS state,
            if(map_contains(form, 'zip'), form['zip'], zip) AS zip
        ),
        edited_at
    FROM households h
    LEFT JOIN (
        SELECT unit_id, id, map(list(field_name), list(new_value)) AS form, max(requested_at) AS edited_at
        FROM last_edits
        GROUP BY ALL
    ) USING (unit_id, id)
),
moved AS (
    SELECT
        id,
        list_transform(
            [address, city, state, zip],
            lambda part:
                coalesce(trim(regexp_replace(translate(lower(part), '.,', ''), '[ \t\r\n]+', ' ', 'g'), ' '), '')
        ) AS parts,
        list_distinct(regexp_extract_all(array_to_string(parts, ' '), '[^ ]+')) AS words
    FROM edited
    WHERE edited_at IS NOT NULL
),
best AS (
    SELECT
        id, entry_id, latitude, longitude,
        len(list_intersect(words, entry_words)) / len(list_distinct(words || entry_words)) AS similarity
    FROM (SELECT * FROM moved ANTI JOIN address_points USING (parts) WHERE parts[1] <> ''), address_words
    WHERE similarity >= 0.7
    QUALIFY similarity = max(similarity) OVER (PARTITION BY id)
),
found AS (
    SELECT id, 'exact' AS way, entry_id, latitude, longitude FROM moved JOIN address_points USING (parts)
    UNION ALL
    SELECT id, 'similar', min(entry_id), min(latitude), min(longitude)
    FROM best
    GROUP BY id
    HAVING count(DISTINCT (latitude, longitude)) = 1
)
SELECT
    id, unit_id, address, city, state, zip, coalesce(edited_at, updated_at) AS updated_at,
    if(edited_at IS NULL, 'unedited', coalesce(way, 'none')) AS located, entry_id,
    if(edited_at IS NULL, e.latitude, f.latitude) AS latitude,
    if(edited_at IS NULL, e.longitude, f.longitude) AS longitude
FROM edited e LEFT JOIN found f USING (id)
