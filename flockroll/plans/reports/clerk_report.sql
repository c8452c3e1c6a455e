-- uses: flagged_households, missing_triage, pending_contact_changes, clerk_worklists, calling_reconciliation
SELECT *, row_number() OVER (PARTITION BY unit_id, section ORDER BY name, item)::INT AS seq
FROM (
    SELECT unit_id, 'flagged_households' AS section, id AS item, household_name AS name FROM flagged_households
    UNION ALL SELECT unit_id, 'missing_members', id, full_name FROM missing_triage
    UNION ALL SELECT unit_id, 'contact_updates', id, full_name FROM pending_contact_changes
    UNION ALL SELECT unit_id, section, id, member_name FROM clerk_worklists
    UNION ALL
    SELECT unit_id, found_in, member_id || ':' || calling_name, full_name FROM calling_reconciliation
    WHERE found_in <> 'both'
)
