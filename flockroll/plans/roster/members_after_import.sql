-- uses: overwriting_records, household_upsert
SELECT
    m.* REPLACE (coalesce((SELECT max(pull_ts) FROM latest_diff WHERE member_id = m.id), lcr_last_seen_at)
        AS lcr_last_seen_at),
    m.id AS origin
FROM members m
ANTI JOIN overwriting_records r ON r.member_id = m.id
UNION ALL BY NAME
SELECT
    r.* EXCLUDE (pull_ts, row_no, full_name, household_name, fingerprint, member_id, action),
    coalesce(m.id, regexp_replace(
        md5(concat_ws('|', 'member', r.unit_id, epoch_us(pull_ts), row_no)),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'
    )) AS id,
    coalesce(m.id, epoch_us(pull_ts) || ':' || row_no) AS origin,
    h.id AS household_id,
    coalesce(r.preferred_name, r.full_name) AS full_name,
    r.full_name AS original_full_name,
    if(m.id IS NULL, 'unknown', m.lcr_status) AS lcr_status,
    if(m.id IS NULL, false, m.is_non_member) AS is_non_member,
    pull_ts AS lcr_last_seen_at, pull_ts AS updated_at, m.latitude, m.longitude, m.notes
FROM (FROM overwriting_records UNION ALL FROM latest_diff WHERE action = 'new') r
JOIN household_upsert h ON h.unit_id = r.unit_id AND h.household_name = r.household_name
LEFT JOIN members m ON m.id = r.member_id
