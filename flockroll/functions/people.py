"""Row-level business rules for members and households."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, struct, unix_micros, when

from flockroll.functions.values import (
    ColumnOrName,
    empty_to_null,
    column,
    is_true,
    vocabulary_sort_key,
    translate,
)
from flockroll.vocabulary import (
    CONTACT_FIELDS,
    MEMBER_STATUS_LABELS,
    PRESENCE_GRACE,
    TERMINAL_STATUSES,
    UNKNOWN_HOUSEHOLD_STATUS,
)


def is_friend() -> Column:
    """Check whether the row is a Friend, a contact that exists only in the app. A null flag means member."""
    return is_true("is_non_member")


def is_non_terminal(status: ColumnOrName = "lcr_status") -> Column:
    """Check that the status is neither null nor terminal. A terminal status explains absence from an export."""
    return is_true(~column(status).isin(*TERMINAL_STATUSES))


def is_expected() -> Column:
    """Check whether the member is expected in the next export."""
    return ~is_friend() & is_non_terminal()


def is_seen_since(
    timestamp: ColumnOrName, grace_period: timedelta = PRESENCE_GRACE
) -> Column:
    """Check whether the member was last seen in an export at or after ``timestamp`` minus ``grace_period``."""
    cutoff_micros = unix_micros(timestamp) - grace_period // timedelta(microseconds=1)
    return is_true(unix_micros("lcr_last_seen_at") >= cutoff_micros)


def match_key() -> Column:
    """Return the member's upstream name for matching, since the display name may be a nickname."""
    return coalesce("original_full_name", "full_name")


def get_contact_value(contacts_col: str, field_name: str = "field_name") -> Column:
    """Look up the value for ``field_name`` in an array of contact values in ``CONTACT_FIELDS`` order."""
    return get(contacts_col, vocabulary_sort_key(field_name, CONTACT_FIELDS))


def resolve_synced_names(operation: ColumnOrName) -> Column:
    """Return a struct of ``full_name`` and ``original_full_name`` for an ``insert`` or ``update``.

    The incoming full name is preserved as the match key, and the preferred name becomes the display name.
    """
    incoming_name = col("full_name")
    preferred_name = empty_to_null("preferred_name")
    should_set_original = when(
        column(operation) == "insert", empty_to_null("original_full_name").isNull()
    ).otherwise(preferred_name != incoming_name)
    original_name = when(should_set_original, incoming_name).otherwise(
        col("original_full_name")
    )
    display_name = coalesce(preferred_name, empty_to_null(original_name), incoming_name)
    return struct(
        display_name.alias("full_name"), original_name.alias("original_full_name")
    )


def status_label(status: ColumnOrName = "lcr_status") -> Column:
    """Return the display label for a member status, or null if the status is not recognized."""
    return translate(status, MEMBER_STATUS_LABELS)


def migrate_status(status: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Map deprecated statuses to their replacements, leaving other values unchanged."""
    return coalesce(translate(status, replacements), status)


def household_display_status() -> Column:
    """Return the household's status, defaulting to Unknown when it is null or empty."""
    return coalesce(empty_to_null("activity_status"), lit(UNKNOWN_HOUSEHOLD_STATUS))
