"""Pre-import validation of pulls against the stored members.

Importing a truncated pull flags the missing members as moved out, and importing one with unparseable
dates nulls every birth date. Both problems can be detected from a few counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from flockroll.functions.cells import parse_date
from flockroll.functions.people import is_expected
from flockroll.operators.exports import HAS_NAME, PULL_KEY, ROW_KEY
from flockroll.vocabulary import COMPLETE_PERCENT


def validate_pulls(
    exports: DataFrame, members: DataFrame, complete_percent: int = COMPLETE_PERCENT
) -> DataFrame:
    """Return each pull's record counts, the corresponding counts for its expected members, and a ``verdict``.

    The verdict is ``cut_short`` if the pull has too few records, ``birth_dates_lost`` if its birth date
    fill rate is too low relative to the stored members, and ``sound`` otherwise.
    """
    pull_counts = (
        exports.selectExpr(
            *ROW_KEY,
            f"{HAS_NAME} AS has_name",
            f"{parse_date('birth_date')} IS NOT NULL AS is_dated",
        )
        .distinct()
        .groupBy(*PULL_KEY)
        .agg(
            expr("count_if(has_name) AS records"),
            expr("count_if(has_name AND is_dated) AS birth_dates"),
        )
    )
    stored_counts = (
        members.filter(is_expected())
        .groupBy("unit_id")
        .agg(
            count("*").alias("expected_members"),
            count("birth_date").alias("stored_birth_dates"),
        )
    )
    verdict_expr = f"""CASE
        WHEN 100 * records < {int(complete_percent)} * expected_members THEN 'cut_short'
        WHEN 100D * birth_dates * expected_members < {int(complete_percent)}D * stored_birth_dates * records
            THEN 'birth_dates_lost'
        ELSE 'sound'
    END AS verdict"""
    return (
        pull_counts.join(stored_counts, "unit_id", "left")
        .fillna(0)
        .selectExpr("*", verdict_expr)
    )
