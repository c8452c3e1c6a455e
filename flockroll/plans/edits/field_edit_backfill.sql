-- uses: field_edits
WITH delivered AS (
    SELECT
        request_id, min(requested_at) AS requested_at,
        date_trunc('week', make_timestamp(epoch_us(min(received_at)))) AS week
    FROM app_requests
    GROUP BY request_id
), edits AS (
    SELECT *, outcome IN ('applied', 'superseded') AS is_valid FROM field_edits JOIN delivered USING (request_id)
)
SELECT
    request_id, target_table, target_id, field_name,
    CASE
        WHEN NOT is_valid THEN outcome
        WHEN EXISTS (
            FROM edits newer
            WHERE newer.is_valid AND newer.week <= own.week
                AND newer.target_table = own.target_table AND newer.target_id = own.target_id
                AND newer.field_name = own.field_name
                AND (newer.requested_at, newer.request_id) > (own.requested_at, own.request_id)
        ) THEN 'superseded'
        ELSE 'applied'
    END AS outcome
FROM edits own
