-- uses: first_listings, numbered_pulls
WITH carried_over AS (
    SELECT unit_id, next_pull_ts AS pull_ts, full_name, fingerprint AS earlier
    FROM first_listings JOIN numbered_pulls USING (unit_id, pull_ts)
),
compared AS (
    SELECT unit_id, pull_ts, fingerprint, earlier
    FROM first_listings FULL JOIN carried_over USING (unit_id, pull_ts, full_name)
)
SELECT
    unit_id, pull_ts, previous_pull_ts, count(fingerprint) AS people,
    if(pull_no > 1, count(fingerprint) FILTER (earlier IS NULL), NULL) AS arrived,
    if(pull_no > 1, count(earlier) FILTER (fingerprint IS NULL), NULL) AS departed,
    if(pull_no > 1, count(*) FILTER (fingerprint <> earlier), NULL) AS changed,
    5 * count(fingerprint) < 4 * count(earlier) AS looks_incomplete
FROM numbered_pulls LEFT JOIN compared USING (unit_id, pull_ts)
GROUP BY unit_id, pull_ts, previous_pull_ts, pull_no
