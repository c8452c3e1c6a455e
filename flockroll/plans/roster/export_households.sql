SELECT
    unit_id, pull_ts, coalesce(nullif(household_name, ''), full_name) AS household_name,
    first(nullif(address, '') ORDER BY row_no) AS address,
    first(nullif(city, '') ORDER BY row_no) AS city,
    first(nullif(state, '') ORDER BY row_no) AS state,
    first(nullif(zip, '') ORDER BY row_no) AS zip,
    list(full_name ORDER BY row_no) AS member_full_names,
    count(*) AS member_count
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM roster_exports WHERE full_name <> '')
GROUP BY 1, 2, 3
