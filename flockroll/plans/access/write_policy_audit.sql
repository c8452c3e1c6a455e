-- uses: distinct_requests
SELECT
    request_id, unit_id, actor_id, actor_role, target_table, verb,
    CASE
        WHEN target_table IN ('members', 'households') THEN signed_in AND verb IN ('insert', 'update')
        WHEN target_table IN ('visits', 'tasks') THEN signed_in AND verb = 'insert'
        WHEN actor_role IS NULL OR verb NOT IN ('insert', 'update', 'delete') THEN false
        WHEN target_table IN ('callings', 'member_contact_changes') THEN verb <> 'delete'
        WHEN target_table IN ('calling_assignments', 'ministering_assignments') THEN true
        WHEN target_table = 'profiles' THEN verb = 'update' AND target_id = actor_id
        WHEN target_table = 'leadership_notes'
            THEN verb = 'insert' AND actor_role IN ('bishop', 'rs_president', 'eq_president')
        WHEN target_table = 'bishop_notes' THEN actor_role = 'bishop'
    END IS TRUE AS allowed
FROM distinct_requests
