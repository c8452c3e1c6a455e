-- uses: roster_normalize
WITH distinct_rows AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM roster_exports
),
cells AS (
    FROM (UNPIVOT distinct_rows ON COLUMNS(* EXCLUDE (unit_id, pull_ts, row_no)) INTO NAME column_name VALUE cell)
    WHERE cell <> ''
),
unread_dates AS (
    SELECT unit_id, pull_ts, row_no, column_name, true AS unread
    FROM roster_normalize UNPIVOT INCLUDE NULLS (parsed FOR column_name IN (
        birth_date, marriage_date, temple_recommend_expiration, confirmation_date, move_in_date,
        ordination_date, sealing_to_spouse, endowment_date, baptism_date
    ))
    WHERE parsed IS NULL
)
SELECT
    unit_id, pull_ts, row_no, column_name, cell,
    CASE
        WHEN unread THEN 'bad_date'
        WHEN column_name = 'gender' AND cell NOT IN ('M', 'F') THEN 'bad_gender'
        WHEN regexp_matches(column_name, '^(is|has|potential)_')
            AND NOT regexp_full_match(lower(cell), '[\s\p{Z}]*(yes|no)[\s\p{Z}]*') THEN 'bad_flag'
    END AS problem
FROM cells
SEMI JOIN roster_normalize USING (unit_id, pull_ts, row_no)
LEFT JOIN unread_dates USING (unit_id, pull_ts, row_no, column_name)
WHERE problem IS NOT NULL
UNION ALL
SELECT
    unit_id, pull_ts, row_no, 'full_name', full_name,
    if((unit_id, pull_ts, row_no) IN (SELECT (unit_id, pull_ts, row_no) FROM cells), 'no_name', 'blank_row')
FROM distinct_rows
WHERE coalesce(full_name, '') = ''
