WITH hits AS (
    SELECT 1 AS search_id, * FROM households WHERE contains(lower(household_name), 'o''')
    UNION ALL
    SELECT 2, * FROM households WHERE activity_status IN ('Less Active', 'Not Active', 'Unknown')
    UNION ALL
    SELECT 3, * FROM households
    WHERE contains(lower(address), 'ave') AND activity_status IN ('Active', 'Check for Moved Out')
    UNION ALL
    SELECT 4, * FROM households WHERE contains(household_name, '&') AND contains(lower(city), 'ton')
)
SELECT search_id, id, unit_id, household_name, address, city, activity_status FROM hits
