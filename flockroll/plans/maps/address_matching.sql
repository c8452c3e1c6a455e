-- uses: address_points, address_words
WITH addresses AS (
    SELECT
        entity, id, unit_id,
        list_transform(
            [address, city, state, zip],
            lambda part:
                coalesce(trim(regexp_replace(translate(lower(part), '.,', ''), '[ \t\r\n]+', ' ', 'g'), ' '), '')
        ) AS parts,
        list_distinct(regexp_extract_all(array_to_string(parts, ' '), '[^ ]+')) AS words
    FROM (
        SELECT 'household' AS entity, * FROM households
        UNION ALL BY NAME
        SELECT 'friend' AS entity, * FROM members WHERE is_non_member
    )
),
missed AS (SELECT * FROM addresses ANTI JOIN address_points USING (parts) WHERE parts[1] <> ''),
best AS (
    SELECT
        entity, id, entry_id, latitude, longitude,
        len(list_intersect(words, entry_words)) / len(list_distinct(words || entry_words)) AS similarity
    FROM missed, address_words
    WHERE similarity >= 0.7
    QUALIFY similarity = max(similarity) OVER (PARTITION BY entity, id)
)
SELECT
    entity, id, unit_id,
    CASE WHEN count(entry_id) = 0 THEN 'none' WHEN count(DISTINCT (latitude, longitude)) > 1 THEN 'ambiguous'
        ELSE 'matched' END AS outcome,
    max(similarity) AS similarity, count(entry_id) AS best_count, min(entry_id) AS entry_id,
    if(outcome = 'matched', min(latitude), NULL) AS latitude, if(outcome = 'matched', min(longitude), NULL) AS longitude
FROM missed LEFT JOIN best USING (entity, id)
GROUP BY entity, id, unit_id
