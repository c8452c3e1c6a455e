SELECT
    [
        'active', 'active_ready_to_serve', 'active_serving', 'active_hold', 'less_active', 'not_active_contact_ok',
        'unknown', 'do_not_contact', 'do_not_contact_hostile', 'check_for_moved_out', 'moved_out', 'deceased',
        'on_mission', 'name_removed', 'name_removal_requested'
    ] AS member_statuses,
    [
        'Active', 'Less Active', 'Not Active', 'Unknown', 'Do NOT Contact', 'Do NOT Contact - Hostile', 'Moved Out',
        'Check for Moved Out'
    ] AS household_statuses
