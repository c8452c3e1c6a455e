"""Validate and apply Friend edits from the app's full form, which submits the fields to change as a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    forall,
    json_object_keys,
    lit,
    size,
    when,
)

from flockroll.functions import cells
from flockroll.functions.dates import parse_strict_iso_date
from flockroll.functions.payloads import parse_json_booleans, parse_json_object
from flockroll.functions.people import resolve_synced_names
from flockroll.functions.values import to_sql_list
from flockroll.operators.edits import apply_contact_edits
from flockroll.operators.geocoding import locate
from flockroll.operators.late_writes import is_current
from flockroll.operators.matching import roster_members, with_household_name
from flockroll.operators.requests import (
    REQUEST_ORDER,
    actor_has_role,
    latest_request_agg,
    apply_validation_rules,
    with_actor,
    with_target,
)
from flockroll.operators.skew import skew_join, with_previous
from flockroll.operators.tables import lookup_columns, update_rows
from flockroll.schemas import MARITAL_FLAGS, ROSTER_FIELDS
from flockroll.vocabulary import ADDRESS_FIELDS, GENDERS, OFFICE_ROLES

FORM_FIELDS = {"full_name": "string", **ROSTER_FIELDS}
FLAGS, DATES = (
    [name for name, dtype in FORM_FIELDS.items() if dtype == target_type]
    for target_type in ("boolean", "date")
)


def _is_valid(edit: Column) -> Column:
    field, value = edit["field"], edit["value"]
    return (
        when(value.isNull(), field != "full_name")
        .when(field == "gender", value.isin(*GENDERS))
        .when(field == "marital_status", value.isin(*MARITAL_FLAGS.values()))
        .when(field.isin(DATES), parse_strict_iso_date(value).isNotNull())
        .otherwise(~field.isin(FLAGS) | edit["is_flag"])
    )


def validate_friend_edits(
    requests: DataFrame, users: DataFrame, members: DataFrame
) -> DataFrame:
    """Validate Friend forms. Office roles may edit Friends in their unit; any invalid value rejects the whole form.

    Adds ``edits``: each submitted ``field`` with its ``value`` as a string, or null if empty.
    Superseded fields are dropped, and a form with none left is ``superseded`` unless it is the Friend's latest.
    """
    entries_sql = ", ".join(
        f"named_struct('field', '{name}', 'value', nullif(parsed.{name}, ''), "
        f"'is_flag', {f'flags.{name} IS NOT NULL' if name in FLAGS else 'false'})"
        for name in FORM_FIELDS
    )
    payload_columns = {
        "parsed": parse_json_object("payload", *FORM_FIELDS),
        "flags": parse_json_booleans("payload", *FLAGS),
        "keys": json_object_keys("payload"),
    }
    submitted_edits_sql = f"IF(size(keys) > 0, filter(array({entries_sql}), entry -> array_contains(keys, entry.field)), array())"
    parsed = requests.withColumns(payload_columns).selectExpr(
        *requests.columns, f"IF(parsed IS NULL, NULL, {submitted_edits_sql}) AS edits"
    )
    current_edits = F.filter("edits", lambda edit: is_current(requests, edit["field"]))
    is_latest = is_current(requests, lit("updated_at"))
    validated = apply_validation_rules(
        with_target(with_actor(parsed, users), roster_members(members, friends=True)),
        "applied",
        denied=actor_has_role(*OFFICE_ROLES),
        no_target="has_target",
        bad_payload=col("edits").isNotNull(),
        bad_value=forall("edits", _is_valid),
        superseded=is_latest | (size(current_edits) > 0),
    )
    return validated.withColumns(
        {"edits": current_edits, "edited_at": when(is_latest, col("requested_at"))}
    )


def _aggregate_name_history(accepted: DataFrame, friends: DataFrame) -> DataFrame:
    """Aggregate each Friend's forms into the values needed to resolve their names.

    Name resolution applies after every form, but from the second form on it does little: it saves an original
    name when a form sets a full name or replaces one preferred name with another. This means no task has to
    process a Friend's forms sequentially.
    """
    form_map_sql = "map_from_arrays(edits.field, edits.value) AS form"
    forms = accepted.selectExpr(
        "target_id AS id", *REQUEST_ORDER, "edited_at", form_map_sql
    ).selectExpr(
        "* EXCEPT (form)",
        "try_element_at(form, 'full_name') AS given",
        "IF(map_contains_key(form, 'preferred_name'), coalesce(form.preferred_name, ''), NULL) AS preferred",
    )
    preferred_name_edits = with_previous(
        forms.filter("preferred IS NOT NULL"),
        ["id"],
        REQUEST_ORDER,
        "preferred",
        "earlier",
    )
    preferred_name_edits = lookup_columns(
        preferred_name_edits, friends, "id", stored="preferred_name"
    )
    replaced_name_sql = "IF(preferred != '', nullif(nullif(coalesce(earlier, stored), ''), preferred), NULL)"
    all_forms = preferred_name_edits.unionByName(
        forms.filter("preferred IS NULL"), allowMissingColumns=True
    )
    order_sql = ", ".join(REQUEST_ORDER)
    return (
        all_forms.selectExpr(
            "*",
            f"coalesce(given, {replaced_name_sql}) AS put_aside",
            "nullif(preferred, '') AS shown",
        )
        .groupBy("id")
        .agg(
            expr(f"min(struct({order_sql}, given, preferred)) AS first"),
            latest_request_agg("put_aside", where="put_aside IS NOT NULL").alias(
                "aside"
            ),
            expr(
                f"min_by(shown, struct({order_sql})) FILTER (WHERE shown IS NOT NULL) AS first_shown"
            ),
            expr("array_compact(array(min(shown), max(shown))) AS shown_names"),
            F.max("edited_at").alias("edited_at"),
        )
    )


def _with_names(edited_friends: DataFrame) -> DataFrame:
    """Set ``full_name`` and ``original_full_name`` from ``_aggregate_name_history`` output and ``last_preferred``."""
    first_form_exprs = {
        "full_name": expr("coalesce(first.given, full_name)"),
        "original_full_name": expr("coalesce(first.given, original_full_name)"),
        "preferred_name": expr("coalesce(first.preferred, preferred_name)"),
    }
    after_first_form = edited_friends.withColumns(first_form_exprs).withColumn(
        "names", resolve_synced_names(lit("update"))
    )
    # If a Friend has no original name, their base name (`plain`) becomes it once a different name is displayed.
    original_name_sql = """CASE
        WHEN aside.request_id != first.request_id THEN aside.put_aside
        WHEN names.original_full_name != '' THEN names.original_full_name
        WHEN exists(shown_names, name -> name != plain) THEN plain
        WHEN exists(shown_names, name -> name != names.full_name) THEN names.full_name
        ELSE names.original_full_name
    END"""
    return (
        after_first_form.withColumn(
            "plain",
            expr("coalesce(nullif(names.full_name, ''), first_shown, names.full_name)"),
        )
        .withColumn("original_full_name", expr(original_name_sql))
        .withColumn(
            "full_name",
            expr(
                "coalesce(nullif(last_preferred, ''), nullif(original_full_name, ''), plain)"
            ),
        )
    )


def _edited_value(name: str, form_col: str) -> Column:
    return expr(
        f"IF(map_contains_key({form_col}, '{name}'), CAST({form_col}.{name} AS {FORM_FIELDS[name]}), {name})"
    )


def _get_latest_field_values(
    accepted: DataFrame, contact_edits: DataFrame | None
) -> DataFrame:
    """Return each Friend's latest field values (``form``) and those as of their last address form (``located``)."""
    sort_key_template = f"struct({', '.join(REQUEST_ORDER)}, {{}} AS is_form) AS turn"
    writes = accepted.selectExpr(
        "target_id AS id", sort_key_template.format("true"), "inline_outer(edits)"
    ).drop("is_flag")
    if contact_edits is not None:
        writes = writes.union(
            contact_edits.selectExpr(
                "target_id",
                sort_key_template.format("false"),
                "field_name",
                "new_value",
            )
        )
    address_writes = writes.filter(
        f"turn.is_form AND field IN {to_sql_list(ADDRESS_FIELDS)}"
    )
    map_aggs = (
        expr(
            f"map_from_entries(collect_list(IF({name} IS NULL, NULL, struct(field, {name}.value)))) AS {name}"
        )
        for name in ("form", "located")
    )
    return (
        skew_join(
            writes,
            address_writes.groupBy("id").agg(F.max("turn").alias("last_move")),
            ["id"],
            "left",
        )
        .groupBy("id", "field")
        .agg(
            expr("max(struct(turn, value)) FILTER (WHERE field IS NOT NULL) AS form"),
            expr(
                "max(struct(turn, value)) FILTER (WHERE field IS NOT NULL AND turn <= last_move) AS located"
            ),
        )
        .groupBy("id")
        .agg(expr("count(located) > 0 AS has_moved"), *map_aggs)
    )


def apply_friend_edits(
    members: DataFrame,
    judged: DataFrame,
    gazetteer: DataFrame,
    contact_edits: DataFrame | None = None,
) -> DataFrame:
    """Update each edited Friend with the latest value per field, resolve their names and geocode any new address.

    Accepted ``contact_edits`` for these Friends are interleaved with the forms in request order.
    """
    accepted = judged.filter("outcome = 'applied'")
    friends = roster_members(members, friends=True)
    latest_values = _get_latest_field_values(accepted, contact_edits)
    address_exprs = {name: _edited_value(name, "located") for name in ADDRESS_FIELDS}
    edited_friends = (
        friends.select(
            "id", "full_name", "original_full_name", "preferred_name", *ADDRESS_FIELDS
        )
        .join(latest_values, "id")
        .join(_aggregate_name_history(accepted, friends), "id")
        .withColumns(
            address_exprs | {"last_preferred": _edited_value("preferred_name", "form")}
        )
    )
    derived_cols = ["full_name", "original_full_name", "latitude", "longitude"]
    changes = locate(_with_names(edited_friends), gazetteer).select(
        "id", "form", "edited_at", "has_moved", *derived_cols
    )
    update_exprs = {name: _edited_value(name, "change.form") for name in ROSTER_FIELDS}
    update_exprs |= {
        name: expr(f"IF(change.has_moved, change.{name}, {name})")
        for name in ("latitude", "longitude")
    }
    update_exprs |= {
        name: col(f"change.{name}") for name in ("full_name", "original_full_name")
    }
    return update_rows(
        members,
        changes,
        update_exprs | {"updated_at": coalesce("change.edited_at", "updated_at")},
    )


def apply_member_edits(
    members: DataFrame, judged: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Apply contact edits and Friend forms in one batch, with the same result as applying them sequentially."""
    forms = judged.filter("outcome = 'applied' AND request_type = 'edit_friend'")
    contact_edits = judged.filter(
        "outcome = 'applied' AND request_type = 'edit_contact'"
    )
    edits_without_forms = skew_join(
        contact_edits, forms.select("target_id").distinct(), ["target_id"], "left_anti"
    )
    return apply_contact_edits(
        apply_friend_edits(members, forms, gazetteer, contact_edits),
        edits_without_forms,
    )


def summarize_friends(
    members: DataFrame, households: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return each Friend's names, location, fingerprint and number of ``accepted`` requests."""
    summary_cols = [
        "full_name",
        "original_full_name",
        "preferred_name",
        "birth_date",
        "address",
        "latitude",
        "longitude",
    ]
    friends = roster_members(members, friends=True).selectExpr(
        "*", f"{cells.field_text()} AS field_text"
    )
    request_counts = accepted.groupBy(col("target_id").alias("id")).count()
    derived_exprs = (
        "coalesce(count, 0) AS applied",
        f"{cells.fingerprint()} AS fingerprint",
    )
    with_counts = with_household_name(friends, households).join(
        request_counts, "id", "left"
    )
    return with_counts.selectExpr(
        "id", "unit_id", *summary_cols, "updated_at", *derived_exprs
    )
