-- uses: household_renames, export_households
WITH renamed AS (
    SELECT h.* REPLACE (coalesce(r.new_name, h.household_name) AS household_name), r.new_name
    FROM households h LEFT JOIN household_renames r ON r.household_id = h.id
),
listed AS (
    FROM export_households JOIN latest_pulls USING (unit_id, pull_ts)
)
SELECT
    unit_id, household_name,
    coalesce(h.id, regexp_replace(
        md5(concat_ws('|', 'household', unit_id, epoch_us(pull_ts), household_name)),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'
    )) AS id,
    h.id AS stored_id,
    CASE
        WHEN pull_ts IS NULL THEN 'untouched'
        WHEN h.id IS NULL THEN 'inserted'
        WHEN new_name IS NULL THEN 'refreshed'
        ELSE 'renamed'
    END AS action,
    if(pull_ts IS NULL, h.address, l.address) AS address,
    if(pull_ts IS NULL, h.city, l.city) AS city,
    if(pull_ts IS NULL, h.state, l.state) AS state,
    if(pull_ts IS NULL, h.zip, l.zip) AS zip,
    if(h.id IS NULL, 'Unknown', activity_status) AS activity_status,
    prior_activity_status,
    coalesce(pull_ts, updated_at) AS updated_at
FROM renamed h FULL JOIN listed l USING (unit_id, household_name)
