WITH services AS (
    SELECT
        unit_id, calling_id, member_id, coalesce(set_apart_date, sustained_date) AS first_day,
        if(status = 'Released', coalesce(released_date, (released_at AT TIME ZONE 'UTC')::DATE) - 1, DATE '2026-07-01')
            AS last_day
    FROM calling_assignments
    WHERE status IN ('Set Apart', 'Active', 'Pending Release', 'Released')
        AND member_id IS NOT NULL AND first_day <= DATE '2026-07-01'
),
calendar AS (
    SELECT unit_id, opened + unnest(range(DATE '2026-07-01' - opened + 1))::INT AS day
    FROM (SELECT unit_id, min(first_day) AS opened FROM services GROUP BY unit_id)
),
held AS (
    SELECT unit_id, calling_id, day, count(DISTINCT member_id) AS holders
    FROM calendar JOIN services USING (unit_id)
    WHERE day BETWEEN first_day AND last_day
    GROUP BY ALL
),
daily AS (
    SELECT
        *, coalesce(holders, 0) AS holder_count,
        day - row_number() OVER (PARTITION BY unit_id, calling_id, holders ORDER BY day)::INT AS streak
    FROM calendar
    CROSS JOIN (SELECT id AS calling_id, calling_name, max_holders FROM callings WHERE is_active)
    LEFT JOIN held USING (unit_id, calling_id, day)
)
SELECT
    unit_id, calling_id, min(day) AS from_date, max(day) AS to_date, count(*)::INT AS days, calling_name, max_holders,
    holder_count,
    CASE WHEN holder_count = 0 THEN 'vacant' WHEN holder_count > max_holders THEN 'overfull' ELSE 'filled' END AS state
FROM daily
GROUP BY unit_id, calling_id, calling_name, max_holders, holder_count, streak
