-- uses: first_listings, numbered_pulls
WITH islands AS (
    SELECT *, pull_no - row_number() OVER (PARTITION BY unit_id, full_name, fingerprint ORDER BY pull_ts) AS island
    FROM first_listings JOIN numbered_pulls USING (unit_id, pull_ts)
)
SELECT
    unit_id, full_name, row_number() OVER (PARTITION BY unit_id, full_name ORDER BY min(pull_ts))::INT AS version_no,
    min(pull_ts) AS valid_from, last(next_pull_ts ORDER BY pull_ts) AS valid_to, count(*) AS pulls,
    first(household_name ORDER BY pull_ts) AS household_name, first(address ORDER BY pull_ts) AS address, fingerprint
FROM islands
GROUP BY unit_id, full_name, fingerprint, island
