"""Row-level access policies for reads and writes.

These filters produce audits and per-role extracts. They do not restrict anyone with direct access to the files.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from flockroll.functions.values import to_sql_list, translate
from flockroll.operators.requests import with_actor
from flockroll.operators.skew import skew_join
from flockroll.operators.tables import union_all
from flockroll.schemas import NOTE_TABLES
from flockroll.vocabulary import (
    LEADERSHIP_ROLES,
    OFFICE_ROLES,
    ROLE_RANKS,
    SENSITIVITY_RANKS,
)

# SQL predicates on the acting user.
SIGNED_IN = "signed_in"
HAS_PROFILE = "actor_role IS NOT NULL"
IS_OWNER = f"{HAS_PROFILE} AND target_id = actor_id"
IS_LEADERSHIP = f"actor_role IN {to_sql_list(LEADERSHIP_ROLES)}"
IS_BISHOP = "actor_role = 'bishop'"

# Access predicate for each table and SQL verb. Anything not listed is denied.
ROW_POLICIES = {
    "members": {"select": SIGNED_IN, "insert": SIGNED_IN, "update": SIGNED_IN},
    "households": {"select": SIGNED_IN, "insert": SIGNED_IN, "update": SIGNED_IN},
    "visits": {"select": SIGNED_IN, "insert": SIGNED_IN},
    "tasks": {"select": SIGNED_IN, "insert": SIGNED_IN},
    "callings": {"select": SIGNED_IN, "insert": HAS_PROFILE, "update": HAS_PROFILE},
    "member_contact_changes": {
        "select": SIGNED_IN,
        "insert": HAS_PROFILE,
        "update": HAS_PROFILE,
    },
    "calling_assignments": {
        "select": SIGNED_IN,
        **dict.fromkeys(("insert", "update", "delete"), HAS_PROFILE),
    },
    "ministering_assignments": dict.fromkeys(
        ("select", "insert", "update", "delete"), HAS_PROFILE
    ),
    "profiles": {"select": IS_OWNER, "update": IS_OWNER},
    "leadership_notes": {"select": IS_LEADERSHIP, "insert": IS_LEADERSHIP},
    "bishop_notes": dict.fromkeys(("select", "insert", "update", "delete"), IS_BISHOP),
}

UNIT_TABLES = tuple(
    table
    for table in ROW_POLICIES
    if table not in ("callings", "profiles", *NOTE_TABLES)
)
DELETABLE_TABLES = tuple(
    table for table, policies in ROW_POLICIES.items() if "delete" in policies
)

# Access predicates for request types that run with the app's own privileges and bypass row policies.
PRIVILEGED_REQUESTS = {
    "set_role": IS_BISHOP,
    "delete_user": IS_BISHOP,
    "merge_member": f"actor_role IN {to_sql_list(OFFICE_ROLES)}",
}

# SQL verb and allowed target tables for each request type.
REQUEST_WRITES = {
    "add_friend": ("insert", ["members"]),
    "promote_friend": ("insert", ["households"]),
    "add_record": ("insert", ["visits", "tasks", "callings"]),
    "record_visit": ("insert", ["visits"]),
    "assign_task": ("insert", ["tasks"]),
    "add_note": ("insert", list(NOTE_TABLES)),
    "edit_contact": ("update", ["members"]),
    "edit_friend": ("update", ["members"]),
    "edit_field": ("update", list(ROW_POLICIES)),
    "remove_row": ("delete", list(ROW_POLICIES)),
    "open_replacement": ("insert", ["calling_assignments"]),
    **dict.fromkeys(
        (
            "move_calling",
            "revert_calling",
            "propose_candidate",
            "set_apart",
            "archive_calling",
            "set_interviewer",
        ),
        ("update", ["calling_assignments"]),
    ),
}

LOWEST_RANK = max(ROLE_RANKS.values())


def is_write_allowed() -> Column:
    """Check whether row policies allow a request's verb on its table. Requires the actor columns; never null."""
    grants = " OR ".join(
        f"(target_table = '{table}' AND verb = '{verb}' AND {predicate})"
        for table, policies in ROW_POLICIES.items()
        for verb, predicate in policies.items()
        if verb != "select"
    )
    return expr(f"({grants}) IS TRUE")


def is_request_allowed() -> Column:
    """Check whether a request is authorized by ``PRIVILEGED_REQUESTS``, or by row policies for other types."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN ({predicate}) IS TRUE"
        for kind, predicate in PRIVILEGED_REQUESTS.items()
    )
    return coalesce(expr(f"CASE request_type {when_clauses} END"), is_write_allowed())


def matches_declared_write() -> Column:
    """Check that the table and verb used to authorize a request match the write its type performs."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN verb = '{verb}' AND target_table IN {to_sql_list(tables)}"
        for kind, (verb, tables) in REQUEST_WRITES.items()
    )
    return expr(
        f"CASE request_type {when_clauses} ELSE request_type IN {to_sql_list(PRIVILEGED_REQUESTS)} END"
    )


def audit_writes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return each distinct request with its actor's role and an ``allowed`` flag."""
    distinct_requests = requests.select(
        "request_id", "unit_id", "actor_id", "target_table", "verb", "target_id"
    ).distinct()
    return with_actor(distinct_requests, users).select(
        "request_id",
        "unit_id",
        "actor_id",
        "actor_role",
        "target_table",
        "verb",
        is_write_allowed().alias("allowed"),
    )


def apply_row_policy(
    df: DataFrame, table: str, verb: str, users: DataFrame, user_id: str
) -> DataFrame:
    """Filter to the rows of ``table`` a user may access with ``verb``. Unknown users and missing policies yield none."""
    predicate = ROW_POLICIES.get(table, {}).get(verb, "false")
    actor = users.filter(col("id") == user_id).selectExpr(
        "id",
        "unit_id",
        "true AS signed_in",
        "role AS actor_role",
        "id AS actor_id",
        "id AS target_id",
    )
    authorized_actor = actor.filter(predicate)
    if "unit_id" not in df.columns:
        return df.filter(authorized_actor.exists())
    return df.join(
        authorized_actor, "id" if predicate == IS_OWNER else "unit_id", "left_semi"
    ).select(*df.columns)


def count_readable_rows(
    users: DataFrame, tables: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Count the rows each user may read in their unit, per table. Each table is counted once per unit."""
    notes = audit_writes(requests.filter("request_type = 'add_note'"), users).filter(
        col("allowed") & col("target_table").isin(*NOTE_TABLES)
    )
    tagged_tables = [
        tables[name].selectExpr("unit_id", f"'{name}' AS target_table")
        for name in UNIT_TABLES
    ]
    row_counts = (
        union_all([*tagged_tables, notes.select("unit_id", "target_table")])
        .groupBy("unit_id")
        .agg(
            *(
                expr(f"count_if(target_table = '{name}') AS {name}")
                for name in (*UNIT_TABLES, *NOTE_TABLES)
            )
        )
    )
    stack_args = ", ".join(
        f"'{table}', IF({policies['select']}, coalesce({table}, 0L), 0L)"
        for table, policies in ROW_POLICIES.items()
    )
    return (
        users.selectExpr(
            "unit_id",
            "id AS actor_id",
            "id AS target_id",
            "role AS actor_role",
            "true AS signed_in",
        )
        .transform(skew_join, row_counts, ["unit_id"], "left")
        .withColumns(
            {
                "profiles": lit(1),
                "callings": tables["callings"].agg(count("*")).scalar(),
            }
        )
        .selectExpr(
            "*",
            f"stack({len(ROW_POLICIES)}, {stack_args}) AS (table_name, visible_rows)",
        )
        .selectExpr(
            "actor_id AS user_id", "table_name", "actor_role AS role", "visible_rows"
        )
    )


def user_rank() -> Column:
    """Return the rank of a user's role, or null if the role is missing or unknown."""
    return translate("role", ROLE_RANKS)


def task_max_viewer_rank() -> Column:
    """Return the maximum rank that may view a task. Rank 1 always has access, even if the permission level is null."""
    return expr(f"least(greatest(permission_level, 1), {LOWEST_RANK})")


def visit_max_viewer_rank() -> Column:
    """Return the maximum rank that may view a visit, using the most restrictive of its privacy columns."""
    sensitivity_rank = coalesce(translate("sensitivity", SENSITIVITY_RANKS), lit(1))
    return when(col("private_to_bishop"), 1).otherwise(
        least(task_max_viewer_rank(), sensitivity_rank)
    )


def explode_by_viewer_rank(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row into one row per ``viewer_rank`` that may view it."""
    return df.withColumn("viewer_rank", explode(sequence(lit(1), max_rank)))
