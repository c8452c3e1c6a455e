-- uses: latest_diff
SELECT
    unit_id, pull_ts, row_no, full_name, preferred_name, household_name, birth_date, move_in_date,
    EXISTS (FROM households h WHERE h.unit_id = r.unit_id AND h.household_name = r.household_name) AS known_household,
    EXISTS (
        FROM members m
        WHERE m.unit_id = r.unit_id AND m.is_non_member AND coalesce(m.original_full_name, m.full_name) = r.full_name
    ) AS friend_namesake
FROM latest_diff r
WHERE action = 'new'
