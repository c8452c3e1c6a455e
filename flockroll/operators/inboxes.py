"""Build each leader's inbox: pending interviews, open tasks and the calling queue rows visible to them.

Interviews and tasks use the same routing. An item goes to its ``assignee`` and to every user in the
unit whose role is in its ``shared_roles``, provided their rank is at most ``reach``, the maximum viewer rank.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    when,
)

from flockroll.functions.values import (
    is_true,
    or_empty,
    collect_sorted_list,
    vocabulary_sort_key,
    to_sql_list,
    translate,
)
from flockroll.operators.calling_lists import (
    build_queue_rows,
    queue_sort_order,
    filter_queued_assignments,
    with_calling,
    with_calling_and_member,
)
from flockroll.operators.policies import (
    explode_by_viewer_rank,
    task_max_viewer_rank,
    user_rank,
    visit_max_viewer_rank,
)
from flockroll.operators.sizes import has_hot_key, is_small
from flockroll.operators.skew import number_rows, skew_join, spread_join, top_per_key
from flockroll.operators.tables import lookup_columns
from flockroll.vocabulary import (
    BISHOPRIC_ROLES,
    INTERVIEW_GROUP,
    OFFICE_ROLES,
    OPEN_TASK_STATUSES,
    PRESIDENCIES,
    ROLE_RANKS,
    TASK_PRIORITIES,
)

HOME_PAGE_VISIT_LIMIT = 5


def _get_leaders(users: DataFrame) -> DataFrame:
    leaders = users.filter("role IS NOT NULL")
    return leaders.select(
        col("id").alias("user_id"), "unit_id", "role", user_rank().alias("rank")
    )


def _get_pending_interviews(assignments: DataFrame) -> DataFrame:
    roles_sql = f"array{to_sql_list(BISHOPRIC_ROLES)}"
    return filter_queued_assignments(assignments, ["Approved"]).selectExpr(
        "*",
        "interview_assigned_to AS assignee",
        f"IF(interview_assigned_group = '{INTERVIEW_GROUP}', {roles_sql}, array()) AS shared_roles",
    )


def _get_open_tasks(tasks: DataFrame, as_of: date | None = None) -> DataFrame:
    return tasks.filter(col("status").isin(*OPEN_TASK_STATUSES)).withColumns(
        {
            "assignee": col("assigned_to"),
            "shared_roles": expr(
                f"IF(assign_to_bishopric, array{to_sql_list(OFFICE_ROLES)}, array())"
            ),
            "reach": task_max_viewer_rank(),
            "overdue": is_true(col("due_date") < as_of),
        }
    )


def _route_to_leaders(
    items: DataFrame, users: DataFrame, *select_exprs: str
) -> DataFrame:
    """Return one row per item and recipient. Two equi-joins avoid an OR join condition on assignee and role."""
    leaders = _get_leaders(users)
    assignee_matches = items.selectExpr(
        "unit_id", "assignee AS user_id", *select_exprs
    ).join(leaders, ["unit_id", "user_id"])
    items_by_role = items.selectExpr(
        "unit_id", "assignee", "explode(shared_roles) AS role", *select_exprs
    )
    role_matches = spread_join(
        items_by_role, leaders, ["unit_id", "role"], is_small(users)
    )
    return assignee_matches.withColumn("assigned_as", lit("person")).unionByName(
        role_matches.filter("assignee IS DISTINCT FROM user_id")
        .drop("assignee")
        .withColumn("assigned_as", lit("group"))
    )


def list_interviews(
    users: DataFrame, assignments: DataFrame, callings: DataFrame, members: DataFrame
) -> DataFrame:
    """List the approved callings with a pending interview assigned to each leader or their group."""
    pending = with_calling_and_member(
        _get_pending_interviews(assignments), callings, members
    )
    detail_columns = ["member_name", "calling_name", "interview_date"]
    routed = _route_to_leaders(pending, users, "id AS assignment_id", *detail_columns)
    return routed.select(
        "user_id", "assignment_id", "unit_id", "assigned_as", *detail_columns
    )


def list_tasks(users: DataFrame, tasks: DataFrame, as_of: date) -> DataFrame:
    """List each leader's open tasks by organization, ranked by highest priority and then earliest due date."""
    detail_columns = ["task_title", "priority", "due_date", "overdue"]
    routed = _route_to_leaders(
        _get_open_tasks(tasks, as_of),
        users,
        "id AS task_id",
        "task_org",
        "reach",
        *detail_columns,
    )
    visible = routed.filter("rank <= reach").select(
        "user_id", "task_id", "task_org", *detail_columns, "assigned_as"
    )
    sort_order = [
        vocabulary_sort_key("priority", TASK_PRIORITIES[::-1]),
        asc_nulls_last("due_date"),
        "task_id",
    ]
    numbered = number_rows(
        visible,
        ["user_id", "task_org"],
        sort_order,
        hot=has_hot_key(tasks, ["unit_id"]),
    )
    return numbered.select(
        "user_id", "task_id", "task_org", "seq", *detail_columns, "assigned_as"
    )


def audit_new_row_visibility(
    users: DataFrame, visits: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Report whether each visit or task is visible to its author, and which users' inboxes contain it.

    Both ``visits`` and ``tasks`` must have a ``request_id`` column.
    """
    inboxes = (
        _route_to_leaders(_get_open_tasks(tasks), users, "id", "reach")
        .filter("rank <= reach")
        .groupBy("id")
        .agg(collect_sorted_list("user_id").alias("inbox"))
    )

    def select_audit_columns(
        df: DataFrame, max_viewer_rank: Column, *extra_exprs: str
    ) -> DataFrame:
        common_columns = [
            "request_id",
            "unit_id",
            "household_id",
            "member_id",
            "assigned_to",
            "permission_level",
            "reach",
        ]
        return df.withColumn("reach", max_viewer_rank).selectExpr(
            *common_columns, *extra_exprs
        )

    visit_exprs = (
        "'visits' AS table_name",
        "visit_title AS title",
        "recorded_by AS author",
        "sensitivity",
    )
    task_exprs = (
        "'tasks' AS table_name",
        "task_title AS title",
        "created_by AS author",
        "inbox",
    )
    audit_rows = select_audit_columns(
        visits, visit_max_viewer_rank(), *visit_exprs
    ).unionByName(
        select_audit_columns(
            tasks.join(inboxes, "id", "left"), task_max_viewer_rank(), *task_exprs
        ),
        allowMissingColumns=True,
    )
    return lookup_columns(
        audit_rows, users, "author", same_unit=True, rank=user_rank()
    ).selectExpr(
        "request_id",
        "table_name",
        "unit_id",
        "title",
        "household_id",
        "member_id",
        "assigned_to",
        "sensitivity",
        "permission_level",
        "(rank <= reach) IS TRUE AS author_sees",
        "coalesce(inbox, array()) AS inbox_user_ids",
    )


def build_home_pages(
    users: DataFrame,
    assignments: DataFrame,
    tasks: DataFrame,
    visits: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize each leader's pending item counts, next interview and most recent visible visits.

    Shared items are aggregated once per role and recent visits selected once per viewer rank, rather than per user.
    """
    leaders = _get_leaders(users).filter("rank IS NOT NULL")
    routing_columns = ["unit_id", "assignee", "shared_roles"]
    upcoming_date = when(col("interview_date") >= as_of, col("interview_date"))
    items = (
        _get_pending_interviews(assignments)
        .select(
            *routing_columns,
            lit(max(ROLE_RANKS.values())).alias("reach"),
            upcoming_date.alias("upcoming"),
        )
        .unionByName(
            _get_open_tasks(tasks, as_of).select(*routing_columns, "reach", "overdue"),
            allowMissingColumns=True,
        )
    )
    workload_agg = expr("""named_struct(
            'interviews', count_if(overdue IS NULL), 'upcoming', min(upcoming),
            'tasks', count(overdue), 'overdue', count_if(overdue)
        )""")
    user_workload = (
        items.withColumnRenamed("assignee", "user_id")
        .join(leaders, ["unit_id", "user_id"])
        .filter("rank <= reach AND NOT array_contains(shared_roles, role)")
        .groupBy("user_id")
        .agg(workload_agg.alias("own"))
    )
    role_workload = (
        items.withColumn("role", explode("shared_roles"))
        .filter(translate("role", ROLE_RANKS) <= col("reach"))
        .groupBy("unit_id", "role")
        .agg(workload_agg.alias("shared"))
    )
    past_visits = explode_by_viewer_rank(
        visits.filter(col("visit_date") <= as_of), visit_max_viewer_rank()
    )
    recent_visits = (
        top_per_key(
            past_visits,
            ["unit_id", "viewer_rank"],
            [desc("visit_date"), "id"],
            HOME_PAGE_VISIT_LIMIT,
        )
        .groupBy("unit_id", col("viewer_rank").alias("rank"))
        .agg(collect_sorted_list("id", "seq").alias("visit_ids"))
    )

    def sum_workload(metric: str) -> Column:
        return expr(f"coalesce(own.{metric}, 0) + coalesce(shared.{metric}, 0)")

    return (
        leaders.join(user_workload, "user_id", "left")
        .transform(skew_join, role_workload, ["unit_id", "role"], "left")
        .transform(skew_join, recent_visits, ["unit_id", "rank"], "left")
        .select(
            "user_id",
            "unit_id",
            "role",
            sum_workload("interviews").alias("interview_count"),
            least("own.upcoming", "shared.upcoming").alias("next_interview"),
            sum_workload("tasks").alias("open_tasks"),
            sum_workload("overdue").alias("overdue_tasks"),
            or_empty("visit_ids").alias("recent_visit_ids"),
        )
    )


def hidden_from_org() -> Column:
    """Return the organization whose president must not see a queue row because it concerns their replacement."""
    return when(col("calling_name").isin(*PRESIDENCIES), col("organization"))


def filter_queue_for_viewer(
    queue: DataFrame, role: Column | str | None, org: Column | str | None
) -> DataFrame:
    """Filter the queue to rows visible to a viewer with this ``role`` and ``org``. Both accept literals or columns."""
    return queue.filter(
        ~is_true((lit(role) == "org_president") & (hidden_from_org() == org))
    )


def list_viewer_queues(
    users: DataFrame, assignments: DataFrame, callings: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each leader's view of their unit's queue, numbered after filtering so gaps cannot reveal hidden rows."""
    queue_rows = build_queue_rows(assignments, callings, members, users).drop(
        "selection"
    )
    viewers = users.filter("role IS NOT NULL").selectExpr(
        "id AS user_id", "unit_id", "role", "org"
    )
    viewer_rows = spread_join(queue_rows, viewers, ["unit_id"], is_small(users))
    visible = filter_queue_for_viewer(viewer_rows, col("role"), col("org"))
    numbered = number_rows(
        visible,
        ["user_id"],
        queue_sort_order(),
        hot=has_hot_key(assignments, ["unit_id"]),
    )
    return numbered.selectExpr(
        "user_id", "id AS assignment_id", "unit_id", "seq", *queue_rows.columns[2:]
    )


def count_queue_rows(
    users: DataFrame, assignments: DataFrame, callings: DataFrame
) -> DataFrame:
    """Count visible and hidden queue rows per leader and status."""
    counts = (
        with_calling(filter_queued_assignments(assignments), callings)
        .groupBy("unit_id", "status", hidden_from_org().alias("presides_over"))
        .count()
    )
    status_counts = counts.groupBy("unit_id", "status").agg(
        F.sum("count").alias("total"),
        expr(
            "map_from_entries(collect_list((presides_over, count)) FILTER (WHERE presides_over IS NOT NULL)) AS hidden"
        ),
    )
    return (
        users.filter("role IS NOT NULL")
        .transform(skew_join, status_counts, ["unit_id"])
        .selectExpr(
            "*",
            "coalesce(IF(role = 'org_president', try_element_at(hidden, org), 0), 0) AS hidden_count",
        )
        .selectExpr(
            "id AS user_id",
            "status",
            "unit_id",
            "total - hidden_count AS visible_count",
            "hidden_count",
        )
    )
