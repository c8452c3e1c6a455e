WITH named AS (
    SELECT DISTINCT unit_id, pull_ts, row_no, nullif(COLUMNS(* EXCLUDE (unit_id, pull_ts, row_no, received_at)), '')
    FROM roster_exports
    WHERE full_name <> ''
),
cells AS (
    SELECT unit_id, pull_ts, row_no, name, trim(regexp_replace(cell, '[\s\p{Z}\x{0b}\x{85}]+', ' ', 'g')) AS cell
    FROM (UNPIVOT named ON COLUMNS(* EXCLUDE (unit_id, pull_ts, row_no)) INTO NAME name VALUE cell)
),
readings AS (
    SELECT
        unit_id, pull_ts, row_no,
        map(list(name), list(CASE lower(cell) WHEN 'yes' THEN true WHEN 'no' THEN false END)) AS flags,
        map(list(name), list(CASE
            WHEN cell LIKE '%0000%' THEN NULL
            WHEN regexp_full_match(cell, '\d\d? [A-Za-z]{3} \d{4}') THEN try_strptime(cell, '%d %b %Y')
            WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d?') THEN try_strptime(cell, '%Y-%m-%d')
            WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') THEN try_strptime(cell, '%m/%d/%Y')
        END::DATE)) AS days
    FROM cells
    GROUP BY ALL
),
typed AS (
    SELECT
        unit_id, pull_ts, row_no, full_name, preferred_name, individual_email, individual_phone, address, city,
        state, zip, gender, days['birth_date'] AS birth_date, birthplace, spouse_name,
        days['marriage_date'] AS marriage_date, flags['is_single'] AS is_single,
        CASE
            WHEN flags['is_married'] THEN 'Married'
            WHEN flags['is_widowed'] THEN 'Widowed'
            WHEN flags['is_divorced'] THEN 'Divorced'
            WHEN flags['is_single'] THEN 'Single'
        END AS marital_status,
        callings, callings_with_dates, temple_recommend_type, temple_recommend_status,
        days['temple_recommend_expiration'] AS temple_recommend_expiration, class_assignment,
        days['confirmation_date'] AS confirmation_date, flags['has_children'] AS has_children,
        flags['is_born_in_covenant'] AS is_born_in_covenant, flags['is_convert'] AS is_convert,
        flags['is_sealed_to_current_spouse'] AS is_sealed_to_current_spouse,
        flags['is_sealed_to_parents'] AS is_sealed_to_parents,
        flags['is_sealed_to_prior_spouse'] AS is_sealed_to_prior_spouse, ministering_brothers,
        ministering_sisters, mission_country, mission_language, priesthood_office, priesthood,
        days['move_in_date'] AS move_in_date, days['ordination_date'] AS ordination_date,
        days['sealing_to_spouse'] AS sealing_to_spouse, seminary_status,
        flags['is_attending_seminary'] AS is_attending_seminary,
        flags['potential_seminary_student'] AS potential_seminary_student,
        days['endowment_date'] AS endowment_date, endowment_status, days['baptism_date'] AS baptism_date,
        flags['is_returned_missionary'] AS is_returned_missionary,
        coalesce(household_name, full_name) AS household_name
    FROM named JOIN readings USING (unit_id, pull_ts, row_no)
)
SELECT
    *,
    md5(concat_ws('|', UNPACK(coalesce(COLUMNS(* EXCLUDE (unit_id, pull_ts, row_no, full_name))::VARCHAR, ''))))
        AS fingerprint
FROM typed
