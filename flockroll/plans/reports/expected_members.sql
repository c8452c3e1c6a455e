SELECT * FROM members
WHERE is_non_member IS NOT TRUE
    AND lcr_status NOT IN ('moved_out', 'deceased', 'on_mission', 'name_removed', 'name_removal_requested')
