-- uses: roster_normalize, expected_members
WITH listed AS (
    SELECT unit_id, pull_ts, count(full_name) AS records, count(birth_date) AS birth_dates
    FROM (SELECT DISTINCT unit_id, pull_ts FROM roster_exports) LEFT JOIN roster_normalize USING (unit_id, pull_ts)
    GROUP BY unit_id, pull_ts
),
counts AS (
    SELECT listed.*, count(id) AS expected_members, count(birth_date) AS stored_birth_dates
    FROM listed LEFT JOIN expected_members USING (unit_id)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN 5 * records < 4 * counts.expected_members THEN 'cut_short'
    WHEN 5 * birth_dates * counts.expected_members < 4 * stored_birth_dates * records THEN 'birth_dates_lost'
    ELSE 'sound'
END AS verdict
FROM counts
