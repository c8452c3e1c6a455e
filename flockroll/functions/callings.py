"""Column expressions for a calling assignment's interviewer and notes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    lit,
    raise_error,
    struct,
    translate,
    when,
)

from flockroll.functions.values import ColumnOrName, empty_to_null, column
from flockroll.vocabulary import INTERVIEW_GROUP

UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def parse_interviewer(selection: ColumnOrName, strict: bool = False) -> Column:
    """Parse a picker value into a struct of the two interviewer columns, at most one of which is set.

    Valid selections are the interview group, a user id, or unassigned (``none``, empty or null).
    Any other value returns null, or fails the job if ``strict`` is set.
    """
    choice = coalesce(selection, lit(""))
    is_user = choice.rlike(UUID_PATTERN)
    is_group = choice == INTERVIEW_GROUP
    parsed = when(
        is_user | is_group | choice.isin("none", ""),
        struct(
            when(is_user, translate(choice, "ABCDEF", "abcdef")).alias(
                "interview_assigned_to"
            ),
            when(is_group, choice).alias("interview_assigned_group"),
        ),
    )
    return (
        parsed.otherwise(raise_error(concat(lit("Not a valid interviewer: "), choice)))
        if strict
        else parsed
    )


def format_interviewer_selection() -> Column:
    """Coalesce the interviewer columns into a picker value: the group, then the user, then an empty string."""
    return coalesce("interview_assigned_group", "interview_assigned_to", lit(""))


def interviewer_display_name(user_name: ColumnOrName) -> Column:
    """Return the interviewer's display name. The group takes precedence over an individual user."""
    return when(
        col("interview_assigned_group") == INTERVIEW_GROUP, "Bishopric"
    ).otherwise(column(user_name))


def append_proposed_notes(
    notes: ColumnOrName, proposed_notes: ColumnOrName, header_date: ColumnOrName
) -> Column:
    """Append the proposal's notes, if any, to the general notes under a dated header."""
    proposal_section = concat(
        lit("From proposal ("),
        date_format(header_date, "MMM dd yyyy"),
        lit("):\n"),
        empty_to_null(proposed_notes),
    )
    return when(proposal_section.isNull(), column(notes)).otherwise(
        concat_ws("\n\n", empty_to_null(notes), proposal_section)
    )
