-- uses: status_vocabularies
WITH successors (retired, successor) AS (
    VALUES
        ('Active - Serving', 'Active'), ('Active - Ready to Serve', 'Active'), ('Active - Hold', 'Active'),
        ('Less-Active', 'Less Active'), ('Not Active - Contact OK', 'Not Active'), ('Not Active - Unknown', 'Unknown')
)
SELECT
    'household' AS entity, id, unit_id, activity_status AS old_status,
    coalesce(own.successor, activity_status) AS new_status,
    coalesce(prior.successor, prior_activity_status) AS new_prior_status,
    new_status IS NULL OR new_status IN (SELECT unnest(household_statuses) FROM status_vocabularies) AS is_valid
FROM households
LEFT JOIN successors own ON own.retired = activity_status
LEFT JOIN successors prior ON prior.retired = prior_activity_status
UNION ALL
SELECT
    'member', id, unit_id, lcr_status, if(lcr_status = 'not_active_unknown', 'unknown', lcr_status) AS new_status, NULL,
    new_status IS NULL OR new_status IN (SELECT unnest(member_statuses) FROM status_vocabularies)
FROM members
