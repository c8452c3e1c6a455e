"""Process requests that insert rows: Friends and their households, visits, tasks, catalog entries and notes.

Each new row's id is derived from its request id, so reprocessing a request is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from flockroll.functions.dates import parse_strict_iso_date
from flockroll.functions.payloads import parse_json_array, parse_json_object
from flockroll.functions.values import (
    empty_to_null,
    or_empty,
    collect_sorted_list,
    deterministic_uuid,
    translate,
)
from flockroll.operators.geocoding import locate
from flockroll.operators.matching import roster_members
from flockroll.operators.policies import LOWEST_RANK, is_write_allowed
from flockroll.operators.requests import (
    actor_has_role,
    accept_first_per_key,
    apply_validation_rules,
    with_actor,
    with_target,
)
from flockroll.operators.skew import skew_join
from flockroll.operators.tables import (
    align_to_schema,
    lookup_columns,
    narrowed_to,
    update_rows,
)
from flockroll.schemas import NOTE_TABLES
from flockroll.sources.scratch import stage
from flockroll.vocabulary import (
    ADDRESS_FIELDS,
    CONTACT_FIELDS,
    OFFICE_ROLES,
    SENSITIVITY_RANKS,
    TASK_PRIORITIES,
    UNKNOWN_HOUSEHOLD_STATUS,
    VISIT_TYPES,
)

DEFAULT_PRIORITY = "Medium"
DEFAULT_SENSITIVITY = "ward_council"

# Payload fields allowed for a new Friend, a new visit, and a new task or calling.
FRIEND_FIELDS = ("full_name", "preferred_name", "gender", *CONTACT_FIELDS)
_PERSON_REFERENCE_FIELDS = ("member_id", "assigned_to")
_FOLLOW_UP_FIELDS = (
    "follow_up_required",
    "follow_up_description",
    *_PERSON_REFERENCE_FIELDS,
)
VISIT_FIELDS = (
    "visit_title",
    "visit_type",
    "visit_date",
    "summary",
    "attendee_ids",
    "sensitivity",
    *_FOLLOW_UP_FIELDS,
)
TASK_FIELDS = (
    "task_title",
    "priority",
    "due_date",
    "assign_to_bishopric",
    "task_org",
    "permission_level",
    *_PERSON_REFERENCE_FIELDS,
)

_VALID_HOUSEHOLD_CONDITION = "target_id IS NULL OR has_target"


def _with_payload(requests: DataFrame, *fields: str) -> DataFrame:
    """Add ``has_payload`` and the payload's ``fields`` as columns. Missing and empty values become null."""
    parsed = requests.withColumn("parsed", parse_json_object("payload", *fields))
    field_exprs = (f"nullif(parsed.{field}, '') AS {field}" for field in fields)
    return parsed.selectExpr(
        "*", "parsed IS NOT NULL AS has_payload", *field_exprs
    ).drop("parsed")


def _row_id(entity_type: str) -> Column:
    """Build a deterministic row id. The two request logs assign ids independently, so form rows include the source."""
    return deterministic_uuid(
        entity_type, expr("nullif(source, 'app_requests')"), "request_id"
    )


def _flag(column_name: str) -> Column:
    return expr(f"CASE {column_name} WHEN 'true' THEN true WHEN 'false' THEN false END")


def _with_conditional_columns(
    df: DataFrame, condition: str, **values: str
) -> DataFrame:
    """Set columns to the given SQL expressions where ``condition`` is true, and to null otherwise."""
    return df.withColumns(
        {
            name: expr(f"IF({condition}, {value}, NULL)")
            for name, value in values.items()
        }
    )


def validate_new_friends(
    requests: DataFrame, users: DataFrame, households: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Validate requests to add Friends, which require an office role.

    A Friend who joins a household shares its address; the others are geocoded.
    """
    parsed = _with_payload(requests, *FRIEND_FIELDS)
    validated = apply_validation_rules(
        with_target(with_actor(parsed, users), households),
        "added",
        denied=actor_has_role(*OFFICE_ROLES),
        bad_payload=col("full_name").isNotNull(),
        no_target=expr(_VALID_HOUSEHOLD_CONDITION),
    )
    with_details = _with_conditional_columns(
        validated,
        "outcome = 'added'",
        household_id="target_id",
        full_name="coalesce(preferred_name, full_name)",
        original_full_name="full_name",
        individual_phone="individual_phone",
        individual_email="individual_email",
    )
    with_address = _with_conditional_columns(
        with_details,
        "outcome = 'added' AND target_id IS NULL",
        **{name: name for name in ADDRESS_FIELDS},
    )
    return locate(with_address, gazetteer)


def build_friend_rows(validated: DataFrame) -> DataFrame:
    """Build member rows for added Friends. They have no status because they do not exist upstream."""
    added = validated.filter("outcome = 'added'").selectExpr(
        "*", "true AS is_non_member", "requested_at AS updated_at"
    )
    return align_to_schema(
        "members", added.withColumn("id", deterministic_uuid("friend", "request_id"))
    )


def validate_promotions(
    requests: DataFrame, users: DataFrame, members: DataFrame, households: DataFrame
) -> DataFrame:
    """Validate requests to create a household for a Friend who has none.

    The actor must have an office role, and the household name must be unique within the unit.
    """
    eligible_friends = roster_members(members, friends=True).filter(
        "household_id IS NULL"
    )
    address_columns = {name: name for name in ADDRESS_FIELDS}
    enriched = with_target(
        with_actor(requests, users),
        eligible_friends,
        friend_name="full_name",
        **address_columns,
    )
    existing_names = households.selectExpr(
        "unit_id", "household_name", "true AS on_file"
    ).distinct()
    with_name = enriched.withColumn(
        "household_name", coalesce(empty_to_null("new_value"), "friend_name")
    )
    checked = apply_validation_rules(
        with_name, denied=actor_has_role(*OFFICE_ROLES), not_eligible="has_target"
    )
    target_checked = stage(
        skew_join(
            accept_first_per_key(checked, ["target_id"], None),
            existing_names,
            ["household_name", "unit_id"],
            "left",
        )
    )
    name_checked = apply_validation_rules(target_checked, name_taken=isnull("on_file"))
    validated = accept_first_per_key(
        name_checked, ["unit_id", "household_name"], "created", loser="name_taken"
    )
    status_literal = f"'{UNKNOWN_HOUSEHOLD_STATUS}'"
    return _with_conditional_columns(
        validated,
        "outcome = 'created'",
        household_name="household_name",
        activity_status=status_literal,
        **address_columns,
    )


def _get_accepted_promotions(validated: DataFrame) -> DataFrame:
    return validated.filter("outcome = 'created'").withColumn(
        "household_id", deterministic_uuid("friend household", "request_id")
    )


def build_friend_household_rows(validated: DataFrame) -> DataFrame:
    """Build household rows for accepted promotions."""
    renames = {"household_id": "id", "requested_at": "updated_at"}
    return align_to_schema(
        "households", _get_accepted_promotions(validated).withColumnsRenamed(renames)
    )


def attach_promoted_friends(members: DataFrame, validated: DataFrame) -> DataFrame:
    """Return ``members`` with each promoted Friend assigned to their new household."""
    return update_rows(
        members,
        _get_accepted_promotions(validated).selectExpr(
            "target_id AS id", "household_id"
        ),
    )


def _resolve_person_references(
    requests: DataFrame, users: DataFrame, members: DataFrame
) -> DataFrame:
    """Look up ``member_id`` and ``assigned_to`` within the request's unit.

    An unmatched reference is set to null and makes ``people_known`` false.
    """
    referenced_members = narrowed_to(members, requests, "member_id")
    enriched = lookup_columns(
        requests,
        referenced_members,
        "member_id",
        same_unit=True,
        known_member="id",
        member_name="full_name",
    )
    enriched = lookup_columns(
        enriched,
        users,
        "assigned_to",
        same_unit=True,
        known_user="id",
        assigned_to_name="full_name",
    )
    resolved_columns = {
        "people_known": expr(
            "member_id <=> known_member AND assigned_to <=> known_user"
        ),
        "member_id": col("known_member"),
        "assigned_to": col("known_user"),
    }
    return enriched.withColumns(resolved_columns).drop("known_member", "known_user")


def validate_new_visits(
    requests: DataFrame,
    users: DataFrame,
    households: DataFrame,
    members: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Validate requests to log a visit, which require a signed-in user, a known visit type and a valid date.

    Sensitivity controls who can see the visit. If ``strict``, an unknown member, assignee or sensitivity rejects
    the request. Otherwise unknown people are set to null, and an unknown sensitivity becomes the most restrictive.
    """
    parsed = _with_payload(requests, *VISIT_FIELDS).withColumns(
        {
            "visit_date": parse_strict_iso_date("visit_date"),
            "attendee_ids": parse_json_array("attendee_ids"),
            "follow_up_required": _flag("follow_up_required"),
            "sensitivity": coalesce("sensitivity", lit(DEFAULT_SENSITIVITY)),
        }
    )
    permission_level = translate("sensitivity", SENSITIVITY_RANKS)
    passes_strict_checks = (
        col("people_known") & permission_level.isNotNull() if strict else lit(True)
    )
    validated = apply_validation_rules(
        _resolve_person_references(
            with_target(with_actor(parsed, users), households), users, members
        ),
        "added",
        denied="signed_in",
        bad_payload="has_payload",
        no_target=expr(_VALID_HOUSEHOLD_CONDITION),
        bad_value=col("visit_type").isin(*VISIT_TYPES)
        & col("visit_date").isNotNull()
        & passes_strict_checks,
    )
    privacy_columns = {
        "sensitivity": when(permission_level.isNull(), "bishop_only").otherwise(
            col("sensitivity")
        ),
        "permission_level": coalesce(permission_level, lit(1)),
    }
    return validated.withColumns(privacy_columns)


def build_visit_rows(validated: DataFrame, members: DataFrame) -> DataFrame:
    """Build visit rows for accepted requests, filtering attendees to members of the unit. Keeps ``request_id``."""
    accepted = validated.filter("outcome = 'added'")
    attendees = (
        accepted.selectExpr(
            "request_id",
            "unit_id",
            "posexplode(array_distinct(attendee_ids)) AS (seat, id)",
        )
        .join(members.select("unit_id", "id"), ["unit_id", "id"])
        .groupBy("request_id")
        .agg(collect_sorted_list("id", "seat").alias("known_ids"))
    )
    visit_columns = {
        "id": _row_id("visit"),
        "household_id": col("target_id"),
        "recorded_by": col("actor_id"),
        "recorded_by_name": col("actor_name"),
        "created_at": col("requested_at"),
        "updated_at": col("requested_at"),
        "attendee_ids": or_empty("known_ids"),
        "member_names": col("member_name"),
        "private_to_bishop": col("sensitivity") == "bishop_only",
    }
    return align_to_schema(
        "visits",
        accepted.join(attendees, "request_id", "left").withColumns(visit_columns),
        "request_id",
    )


def validate_new_tasks_and_callings(
    requests: DataFrame,
    users: DataFrame,
    households: DataFrame,
    members: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Validate requests to add tasks (any signed-in user) and catalog callings (users with a profile).

    A task is open to all ranks unless it has a permission level. If ``strict``, an unknown member, assignee or level
    rejects the request. Otherwise unknown people are set to null, and an unknown level becomes the most restrictive.
    """
    permission_levels = {str(level): level for level in range(1, LOWEST_RANK + 1)}
    parsed = _with_payload(
        requests, *TASK_FIELDS, "calling_name", "organization"
    ).withColumns(
        {
            "title": expr("IF(target_table = 'tasks', task_title, calling_name)"),
            "priority": coalesce("priority", lit(DEFAULT_PRIORITY)),
            "due_day": parse_strict_iso_date("due_date"),
            "assign_to_bishopric": _flag("assign_to_bishopric"),
            "permission_level": translate(
                coalesce("permission_level", lit(str(LOWEST_RANK))), permission_levels
            ),
        }
    )
    passes_strict_checks = (
        expr("people_known AND permission_level IS NOT NULL") if strict else lit(True)
    )
    validated = apply_validation_rules(
        _resolve_person_references(
            with_target(with_actor(parsed, users), households), users, members
        ),
        "added",
        denied=expr("IF(target_table = 'tasks', signed_in, actor_role IS NOT NULL)"),
        bad_payload="has_payload",
        no_target=expr(f"target_table != 'tasks' OR {_VALID_HOUSEHOLD_CONDITION}"),
        bad_value=col("priority").isin(*TASK_PRIORITIES)
        & expr("title IS NOT NULL AND (due_date IS NULL OR due_day IS NOT NULL)")
        & passes_strict_checks,
    ).fillna(1, ["permission_level"])
    is_added = "outcome = 'added'"
    with_common_columns = _with_conditional_columns(
        validated, is_added, title="title", priority="priority"
    )
    task_columns = {
        "household_id": "target_id",
        "status": "'Not Started'",
        "due_date": "due_day",
    }
    with_task_columns = _with_conditional_columns(
        with_common_columns, f"{is_added} AND target_table = 'tasks'", **task_columns
    )
    return _with_conditional_columns(
        with_task_columns,
        f"{is_added} AND target_table = 'callings'",
        organization="organization",
    )


def _build_table_rows(validated: DataFrame, table: str, **values: str) -> DataFrame:
    timestamp_columns = {"created_at": "requested_at", "updated_at": "requested_at"}
    columns = {
        name: expr(value) for name, value in (values | timestamp_columns).items()
    }
    added = validated.filter(f"outcome = 'added' AND target_table = '{table}'")
    return align_to_schema(
        table,
        added.withColumn("id", _row_id(table)).drop("source").withColumns(columns),
        "request_id",
    )


def build_task_rows(validated: DataFrame) -> DataFrame:
    """Build task rows for accepted requests. Keeps ``request_id``."""
    return _build_table_rows(
        validated, "tasks", created_by="actor_id", created_by_name="actor_name"
    )


def build_calling_rows(validated: DataFrame) -> DataFrame:
    """Build calling catalog rows for accepted requests."""
    return _build_table_rows(
        validated, "callings", is_active="true", is_leadership="false"
    )


def validate_notes(
    requests: DataFrame, users: DataFrame, members: DataFrame
) -> DataFrame:
    """Validate confidential notes on members of the unit. The actor needs write access to the note table."""
    return apply_validation_rules(
        with_target(with_actor(requests, users), members),
        "added",
        denied=is_write_allowed()
        & col("target_table").isin(*NOTE_TABLES)
        & (col("verb") == "insert"),
        no_target="has_target",
        bad_value=col("new_value") != "",
    )


def build_note_rows(validated: DataFrame, table: str) -> DataFrame:
    """Build the rows that accepted requests insert into the given note table."""
    return validated.filter(f"outcome = 'added' AND target_table = '{table}'").select(
        deterministic_uuid("note", "request_id").alias("id"),
        "unit_id",
        col("target_id").alias("member_id"),
        col("new_value").alias("note"),
        col("actor_id").alias("created_by"),
        col("requested_at").alias("created_at"),
    )
