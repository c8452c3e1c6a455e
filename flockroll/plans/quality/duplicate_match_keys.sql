-- uses: latest_records
WITH stored AS (
    FROM members WHERE is_non_member IS NOT TRUE
),
match_keys (unit_id, key_kind, value_1, value_2) AS (
    SELECT unit_id, 'stored_name', coalesce(original_full_name, full_name), NULL FROM stored
    UNION ALL SELECT unit_id, 'stored_fallback', preferred_name, household_id FROM stored
    UNION ALL SELECT unit_id, 'export_name', full_name, NULL FROM latest_records
    UNION ALL SELECT unit_id, 'export_fallback', preferred_name, household_name FROM latest_records
)
SELECT *, count(*) AS occurrences FROM match_keys GROUP BY ALL HAVING count(*) > 1
