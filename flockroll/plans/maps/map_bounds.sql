-- uses: household_map
SELECT
    unit_id, view_name, count(*) AS pin_count, count(*) FILTER (drawable) AS drawn_count,
    min(latitude) FILTER (drawable) AS south, max(latitude) FILTER (drawable) AS north,
    min(longitude) FILTER (drawable) AS west, max(longitude) FILTER (drawable) AS east
FROM (
    SELECT 'all' AS view_name, * FROM household_map
    UNION ALL SELECT 'unknown', * FROM household_map WHERE status = 'Unknown'
    UNION ALL SELECT 'outreach', * FROM household_map WHERE status IN ('Less Active', 'Not Active', 'Friend')
)
GROUP BY ALL
