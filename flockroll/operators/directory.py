"""Member and household queries: directory listing, search and detail documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from flockroll.functions.dates import date_desc_sort_key, date_asc_sort_key
from flockroll.functions.people import is_friend, status_label
from flockroll.functions.values import (
    contains_text,
    is_true,
    or_empty,
    collect_sorted_list,
)
from flockroll.operators.outreach import ministers
from flockroll.operators.skew import number_within_unit
from flockroll.operators.tables import prefilter_children, lookup_columns

CLOSED_ASSIGNMENT_STATUSES = ("Released", "Declined", "Withdrawn")

# Columns included for each nested row of a detail document. Long text fields stay in their source tables.
PERSON_CARD_COLUMNS = (
    "id",
    "full_name",
    "lcr_status",
    "individual_phone",
    "individual_email",
)
TASK_CARD_COLUMNS = (
    "id",
    "task_title",
    "status",
    "priority",
    "due_date",
    "assigned_to_name",
)
VISIT_CARD_COLUMNS = (
    "id",
    "visit_date",
    "visit_type",
    "visit_title",
    "recorded_by_name",
)
ASSIGNMENT_CARD_COLUMNS = (
    "id",
    "calling_id",
    "status",
    "sustained_date",
    "set_apart_date",
    "released_date",
)


@dataclass(frozen=True)
class SearchCriteria:
    """Search filters, combined with AND. A filter with no text or values matches every row.

    ``contains`` maps a column to a substring, and ``one_of`` maps a column to its allowed values.
    ``serves_in`` maps a calling catalog column to a list of values; at least one of the member's
    active callings must match one of them.
    """

    contains: Mapping[str, str] = field(default_factory=dict)
    one_of: Mapping[str, Sequence[str]] = field(default_factory=dict)
    serves_in: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def row_filter(self) -> Column:
        """Build the predicate for the ``contains`` and ``one_of`` filters, which need no join."""
        text_filters = [
            contains_text(name, substring)
            for name, substring in self.contains.items()
            if substring
        ]
        value_filters = [
            col(name).isin(*values) for name, values in self.one_of.items() if values
        ]
        return reduce(and_, text_filters + value_filters, lit(True))


def _apply_search_filters(df: DataFrame, filters: Mapping[int, Column]) -> DataFrame:
    """Return one row per input row and matching search, evaluating all searches in a single scan."""
    matched_search_ids = array(
        *(when(condition, search_id) for search_id, condition in filters.items())
    )
    return df.select(explode(matched_search_ids).alias("search_id"), "*").filter(
        "search_id IS NOT NULL"
    )


def search_households(
    households: DataFrame, searches: Mapping[int, SearchCriteria]
) -> DataFrame:
    """Run a batch of searches and return each matching household row with its ``search_id``."""
    return _apply_search_filters(
        households,
        {search_id: search.row_filter() for search_id, search in searches.items()},
    )


def search_members(
    members: DataFrame,
    assignments: DataFrame,
    callings: DataFrame,
    searches: Mapping[int, SearchCriteria],
) -> DataFrame:
    """Run a batch of searches and return each matching member row with its ``search_id``."""
    filters = {search_id: search.row_filter() for search_id, search in searches.items()}
    calling_filters = {}
    for search_id, search in searches.items():
        for name, values in search.serves_in.items():
            if values:
                flag = f"_serves_{len(calling_filters)}"
                calling_filters[flag] = col(name).isin(*values)
                filters[search_id] &= col(flag)
    if not calling_filters:
        return _apply_search_filters(members, filters)
    matched_callings = (
        callings.filter(reduce(or_, calling_filters.values()))
        .withColumns(calling_filters)
        .selectExpr("id AS calling_id", *calling_filters)
    )
    member_flags = (
        assignments.filter("status = 'Active'")
        .join(matched_callings, "calling_id")
        .groupBy(col("member_id").alias("id"))
        .agg(*(bool_or(flag).alias(flag) for flag in calling_filters))
    )
    return _apply_search_filters(
        members.join(member_flags, "id", "left"), filters
    ).drop(*calling_filters)


def list_directory(members: DataFrame) -> DataFrame:
    """List everyone in each unit by display name, with the upstream name as a subtitle where it differs."""
    entries = members.select(
        "id",
        "unit_id",
        "full_name",
        expr("nullif(nullif(original_full_name, ''), full_name) AS subtitle"),
        "individual_phone",
        "individual_email",
        status_label().alias("status_label"),
        is_friend().alias("is_friend"),
    )
    numbered = number_within_unit(entries, ["full_name", "id"], members)
    return numbered.select("id", "unit_id", "seq", *entries.columns[2:])


def _join_child_lists(parents: DataFrame, *children: DataFrame) -> DataFrame:
    """Left-join child lists to their parents. The lists are pre-aggregated by parent ``id`` to avoid join fan-out."""
    joined = reduce(lambda acc, child: acc.join(child, "id", "left"), children, parents)
    return joined.withColumns(
        {
            name: or_empty(name)
            for child in children
            for name in child.columns
            if name != "id"
        }
    )


def _collect_tasks(tasks: DataFrame, foreign_key: str, parents: DataFrame) -> DataFrame:
    grouped = prefilter_children(tasks, foreign_key, parents).groupBy(foreign_key)
    return grouped.agg(
        collect_sorted_list(struct(*TASK_CARD_COLUMNS), date_asc_sort_key("due_date"))
    ).toDF("id", "tasks")


def _collect_visits(
    visits: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    grouped = prefilter_children(visits, foreign_key, parents).groupBy(foreign_key)
    return grouped.agg(
        collect_sorted_list(
            struct(*VISIT_CARD_COLUMNS), date_desc_sort_key("visit_date")
        )
    ).toDF("id", "visits")


def member_documents(
    members: DataFrame,
    households: DataFrame,
    tasks: DataFrame,
    visits: DataFrame,
    assignments: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Build one document per member, with their tasks, the visits involving them, and current and past callings."""
    participant_ids_sql = (
        "array_distinct(array_append(coalesce(attendee_ids, array()), member_id))"
    )
    assignment_card = struct(*ASSIGNMENT_CARD_COLUMNS)
    is_current = isnull("archived_at") & ~col("status").isin(
        *CLOSED_ASSIGNMENT_STATUSES
    )
    assignment_lists = (
        prefilter_children(assignments, "member_id", members)
        .groupBy("member_id")
        .agg(
            collect_sorted_list(assignment_card, where=is_current),
            collect_sorted_list(
                assignment_card,
                date_desc_sort_key("released_date"),
                where=col("status") == "Released",
            ),
        )
        .toDF("id", "current_assignments", "past_assignments")
    )
    pending_updates = (
        changes.filter("NOT synced_to_lcr")
        .selectExpr("member_id AS id", "true AS update_pending")
        .distinct()
    )
    headers = (
        lookup_columns(
            members, households, "household_id", household_name="household_name"
        )
        .select(
            "id", "unit_id", "full_name", "household_id", "household_name", "lcr_status"
        )
        .join(pending_updates, "id", "left")
        .withColumn("update_pending", is_true("update_pending"))
    )
    participant_visits = visits.selectExpr(
        *VISIT_CARD_COLUMNS, f"explode({participant_ids_sql}) AS person_id"
    )
    history = [
        _collect_tasks(tasks, "member_id", members),
        _collect_visits(participant_visits, "person_id", members),
    ]
    return _join_child_lists(headers, *history, assignment_lists)


def household_documents(
    households: DataFrame,
    members: DataFrame,
    ministering_assignments: DataFrame,
    tasks: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Build one document per household, with its members, Friends, ministers, tasks and visits."""
    person_card = struct(*PERSON_CARD_COLUMNS)
    person_lists = (
        prefilter_children(members, "household_id", households)
        .groupBy("household_id")
        .agg(
            collect_sorted_list(person_card, "full_name", where=~is_friend()),
            collect_sorted_list(person_card, "full_name", where=is_friend()),
        )
        .toDF("id", "members", "friends")
    )
    minister_lists = (
        ministers(
            prefilter_children(ministering_assignments, "household_id", households),
            members,
        )
        .groupBy("household_id")
        .agg(collect_sorted_list(struct("id", "full_name")))
        .toDF("id", "ministers")
    )
    headers = households.select("id", "unit_id", "household_name", "activity_status")
    history = [
        _collect_tasks(tasks, "household_id", households),
        _collect_visits(visits, "household_id", households),
    ]
    return _join_child_lists(headers, person_lists, minister_lists, *history)
