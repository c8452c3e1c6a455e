SELECT
    entry_id, latitude, longitude,
    translate(lower(concat_ws(' ', address, city, state, zip)), '.,', '') AS line,
    list_distinct(regexp_extract_all(line, '[^ \t\r\n]+')) AS entry_words
FROM gazetteer
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND regexp_matches(address, '[^ \t\r\n.,]')
