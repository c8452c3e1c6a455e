"""Schemas for the roster export and the stored tables."""

Columns = dict[str, str]

# Roster export fields as (column name, parsed type, upstream header).
EXPORT_CELLS = (
    ("full_name", "string", "Full Name"),
    ("preferred_name", "string", "Preferred Name"),
    ("individual_email", "string", "Individual E-mail"),
    ("individual_phone", "string", "Individual Phone"),
    ("address", "string", "Address - Street 1"),
    ("city", "string", "Address - City"),
    ("state", "string", "Address - State or Province"),
    ("zip", "string", "Address - Postal Code"),
    ("gender", "string", "Gender"),
    ("birth_date", "date", "Birth Date (1 Jan 1990)"),
    ("birthplace", "string", "Birthplace"),
    ("spouse_name", "string", "Spouse Name"),
    ("marriage_date", "date", "Marriage Date"),
    ("is_single", "boolean", "Is Single"),
    ("is_married", "boolean", "Is Married"),
    ("is_widowed", "boolean", "Is Widowed"),
    ("is_divorced", "boolean", "Is Divorced"),
    ("callings", "string", "Callings"),
    ("callings_with_dates", "string", "Callings with Date Sustained"),
    ("temple_recommend_type", "string", "Temple Recommend Type"),
    ("temple_recommend_status", "string", "Temple Recommend Status"),
    ("temple_recommend_expiration", "date", "Temple Recommend Expiration Date"),
    ("class_assignment", "string", "Class Assignment"),
    ("confirmation_date", "date", "Confirmation Date"),
    ("has_children", "boolean", "Has Children"),
    ("is_born_in_covenant", "boolean", "Is Born in Covenant"),
    ("is_convert", "boolean", "Is Convert"),
    ("is_sealed_to_current_spouse", "boolean", "Is Sealed to Current Spouse"),
    ("is_sealed_to_parents", "boolean", "Is Sealed to Parents"),
    ("is_sealed_to_prior_spouse", "boolean", "Is Sealed to a Prior Spouse"),
    ("ministering_brothers", "string", "Ministering Brothers"),
    ("ministering_sisters", "string", "Ministering Sisters"),
    ("mission_country", "string", "Mission Country"),
    ("mission_language", "string", "Mission Language"),
    ("priesthood_office", "string", "Priesthood office"),
    ("priesthood", "string", "Priesthood"),
    ("move_in_date", "date", "Move In Date"),
    ("ordination_date", "date", "Ordination Date"),
    ("sealing_to_spouse", "date", "Sealing to Spouse"),
    ("seminary_status", "string", "Seminary Status"),
    ("is_attending_seminary", "boolean", "Is Attending Seminary"),
    ("potential_seminary_student", "boolean", "Potential Seminary Student"),
    ("endowment_date", "date", "Endowment Date"),
    ("endowment_status", "string", "Endowment Status"),
    ("baptism_date", "date", "Baptism Date"),
    ("is_returned_missionary", "boolean", "Is Returned Missionary"),
    ("household_name", "string", "Head of House and Spouse"),
)
CELL_TYPES: Columns = {name: data_type for name, data_type, _ in EXPORT_CELLS}
CELL_HEADERS = {name: header for name, _, header in EXPORT_CELLS}

# Flag columns used to derive ``marital_status``; the first true flag takes precedence.
MARITAL_FLAGS = {
    "is_married": "Married",
    "is_widowed": "Widowed",
    "is_divorced": "Divorced",
    "is_single": "Single",
}


def _build_roster_fields() -> Columns:
    fields = {}
    for name, data_type in CELL_TYPES.items():
        if name in ("is_married", "is_widowed", "is_divorced"):
            fields["marital_status"] = "string"
        elif name not in ("full_name", "household_name"):
            fields[name] = data_type
    return fields


# Member columns owned by the upstream system, in fingerprint order.
ROSTER_FIELDS = _build_roster_fields()


def _parse_columns(spec: str) -> Columns:
    """Parse a comma-separated list of column definitions. Columns without a type default to string."""
    entries = (entry.split() for entry in spec.split(","))
    return {
        name: type_tokens[0] if type_tokens else "string"
        for name, *type_tokens in entries
    }


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Application database tables.
STORED_TABLES: dict[str, Columns] = {
    "members": {
        **_parse_columns(
            "id, unit_id bigint, household_id, full_name, original_full_name"
        ),
        **ROSTER_FIELDS,
        **_parse_columns(
            """lcr_status, lcr_last_seen_at timestamp, is_non_member boolean, latitude double, longitude double,
            updated_at timestamp, notes"""
        ),
    },
    "households": _parse_columns(
        """id, unit_id bigint, household_name, address, city, state, zip, activity_status, prior_activity_status,
        latitude double, longitude double, updated_at timestamp"""
    ),
    "member_contact_changes": _parse_columns(
        """id, unit_id bigint, member_id, field_name, old_value, new_value, changed_by, changed_at timestamp,
        synced_to_lcr boolean, synced_at timestamp, synced_by"""
    ),
    "callings": _parse_columns(
        """id, calling_name, organization, is_leadership boolean, max_holders int, is_active boolean, priority,
        created_at timestamp, updated_at timestamp"""
    ),
    "calling_assignments": _parse_columns(
        """id, unit_id bigint, calling_id, member_id, household_id, status, notes, proposed_notes, approved_by,
        approved_date date, extended_date date, accepted_date date, sustained_date date, set_apart_date date,
        interview_assigned_to, interview_assigned_group, interview_date date, releasing_member_id,
        releasing_member_name, released_date date, released_at timestamp, released_by, archived_at timestamp,
        archived_by, updated_at timestamp"""
    ),
    "ministering_assignments": _parse_columns(
        "id, unit_id bigint, minister_member_id, household_id, assignment_type"
    ),
    "visits": _parse_columns(
        """id, unit_id bigint, household_id, member_id, visit_title, visit_date date, visit_type, recorded_by,
        recorded_by_name, summary, needs_identified, follow_up_required boolean, follow_up_description,
        follow_up_status, assigned_to, assigned_to_name, assignment_org, sensitivity, private_to_bishop boolean,
        private_owner, created_at timestamp, updated_at timestamp, call_recording_url, permission_level int,
        member_names, attendee_ids array<string>"""
    ),
    "tasks": _parse_columns(
        """id, unit_id bigint, task_title, task_type, source, description, household_id, member_id, assigned_to,
        assigned_to_name, assignment_org, priority, status, due_date date, completion_notes, visit_id,
        created_at timestamp, updated_at timestamp, created_by, created_by_name, completed_date date,
        assign_to_bishopric boolean, task_org, permission_level int, follow_up_type, follow_up_priority,
        member_name"""
    ),
    "app_users": _parse_columns(
        """id, unit_id bigint, email, created_at timestamp, last_sign_in_at timestamp, role, full_name, org,
        can_interview boolean"""
    ),
}

# Confidential member notes, one table per audience. Optional in a data directory.
NOTE_TABLES: dict[str, Columns] = dict.fromkeys(
    ("leadership_notes", "bishop_notes"),
    _parse_columns(
        "id, unit_id bigint, member_id, note, created_by, created_at timestamp"
    ),
)

# Input tables from external sources.
INPUT_TABLES: dict[str, Columns] = {
    "roster_exports": {
        **_parse_columns(
            "unit_id bigint, pull_ts timestamp, row_no bigint, received_at timestamp"
        ),
        **dict.fromkeys(CELL_TYPES, "string"),
    },
    "app_requests": _parse_columns(
        """request_id bigint, unit_id bigint, requested_at timestamp, received_at timestamp, actor_id, request_type,
        target_table, verb, target_id, field_name, new_value, candidate_ids array<string>, payload"""
    ),
    "gazetteer": _parse_columns(
        "entry_id bigint, address, city, state, zip, latitude double, longitude double"
    ),
}

# A second request log, from the app's full forms and delete buttons. Optional in a data directory.
FORM_TABLES: dict[str, Columns] = {
    "form_requests": _parse_columns(
        """request_id bigint, unit_id bigint, requested_at timestamp, received_at timestamp, actor_id, request_type,
        target_table, verb, target_id, payload"""
    )
}

# ``source`` identifies the log that a request came from.
_REQUEST_SUMMARY = """source, request_id bigint, unit_id bigint, requested_at timestamp, actor_id, request_type,
    target_table, target_id, field_name, new_value, payload"""

# Export rows that have passed the ingestion gate. These tables are append-only, and their files are never moved.
GATED_TABLES: dict[str, Columns] = dict.fromkeys(
    ("released_exports", "late_exports"), INPUT_TABLES["roster_exports"]
)
# State tables of the ingestion gate, which overwrites or compacts their files as it runs and may delete the old ones.
GATE_STATE_TABLES = ("held_files", "deliveries")

# Logs and state persisted between runs to avoid reprocessing. These tables are initially empty.
LOG_TABLES: dict[str, Columns] = {
    "pull_log": _parse_columns(
        """unit_id bigint, pull_ts timestamp, outcome, rows_read bigint, rows_dropped bigint, records bigint,
        unchanged_records bigint, changed_records bigint, renamed_records bigint, new_records bigint,
        updated_members bigint, renamed_members bigint, present_members bigint"""
    ),
    "arrival_log": _parse_columns(
        "id, unit_id bigint, pull_ts timestamp, row_no bigint, full_name, household_name"
    ),
    "request_log": _parse_columns(f"{_REQUEST_SUMMARY}, outcome"),
    "rejected_requests": _parse_columns(f"{_REQUEST_SUMMARY}, reason"),
    "presence_state": _parse_columns(
        "unit_id bigint, full_name, last_seen_at timestamp, is_missing boolean"
    ),
    "presence_checks": _parse_columns(
        "unit_id bigint, pull_ts timestamp, rows_read bigint"
    ),
    "presence_events": _parse_columns(
        "unit_id bigint, full_name, pull_ts timestamp, event, last_seen_at timestamp"
    ),
    "pull_files": _parse_columns("unit_id bigint, pull_ts timestamp, file"),
    "held_files": _parse_columns(
        "unit_id bigint, pull_ts timestamp, file, last_at timestamp"
    ),
    "deliveries": _parse_columns(
        """unit_id bigint, pull_ts timestamp, delivery_no int, opened_at timestamp, closed_at timestamp,
        row_count bigint, outcome"""
    ),
    **GATED_TABLES,
    "silence_events": _parse_columns(
        "unit_id bigint, event_at timestamp, event, last_heard_at timestamp"
    ),
    "silence_clock": _parse_columns("heard_at timestamp"),
    "unpinned_households": _parse_columns(
        "id, unit_id bigint, address, city, state, zip, updated_at timestamp"
    ),
    "visit_totals": _parse_columns("id, visit_count bigint, last_visit_date date"),
    "current_contacts": _parse_columns(
        """unit_id bigint, member_id, field_name, request_id bigint, requested_at timestamp, current_value,
        edit_count bigint, differs boolean"""
    ),
}

# All tables that a warehouse copy must include for processing to resume from it.
PERSISTED_TABLES = STORED_TABLES | NOTE_TABLES | LOG_TABLES

TABLES = PERSISTED_TABLES | INPUT_TABLES | FORM_TABLES
