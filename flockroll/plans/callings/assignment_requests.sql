-- uses: distinct_requests
SELECT r.*, row_number() OVER (PARTITION BY request_type, target_id ORDER BY turn) AS step
FROM distinct_requests r
SEMI JOIN calling_assignments a ON a.id = r.target_id AND a.unit_id = r.unit_id
