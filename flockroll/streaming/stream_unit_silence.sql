WITH arrivals AS (
    SELECT
        unit_id, received_at AS last_heard_at, received_at + INTERVAL 240 HOUR AS deadline,
        lead(received_at) OVER (PARTITION BY unit_id ORDER BY received_at) AS next_at,
        greatest(max(received_at) OVER (), TIMESTAMPTZ '2026-07-01 00:00:00+00') AS final_time
    FROM (SELECT DISTINCT unit_id, received_at FROM roster_exports)
)
SELECT unit_id, deadline AS event_at, 'silent' AS event, last_heard_at
FROM arrivals
WHERE coalesce(next_at, final_time) > deadline
UNION ALL
SELECT unit_id, next_at, 'resumed', last_heard_at FROM arrivals WHERE next_at > deadline
