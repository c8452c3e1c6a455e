"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    datediff,
    lit,
    negative,
    pmod,
    unix_date,
    unix_micros,
    when,
)

from flockroll.functions.values import ColumnOrName, column

MICROS_PER_DAY = 86_400_000_000
NULLS_LAST_SORT_KEY = 2**31 - 1

# Inclusive upper bounds on days since the last visit for the recent and aging bands.
RECENT_DAYS = 30
AGING_DAYS = 90


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def parse_strict_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date formatted exactly as yyyy-MM-dd. Return null for anything else."""
    return when(
        column(text).rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"),
        column(text).try_cast("date"),
    )


def date_asc_sort_key(date_col: ColumnOrName) -> Column:
    """Return an ascending sort key for a date, with nulls last."""
    return coalesce(unix_date(date_col), lit(NULLS_LAST_SORT_KEY))


def date_desc_sort_key(date_col: ColumnOrName) -> Column:
    """Return a key that, sorted ascending, puts the latest dates first and nulls last."""
    return coalesce(negative(unix_date(date_col)), lit(NULLS_LAST_SORT_KEY))


def days_since(date_col: ColumnOrName, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``, negative for future dates."""
    return datediff(lit(as_of), date_col)


def recency_band(last_visit: ColumnOrName, as_of: date) -> Column:
    """Bucket the time since a household's last visit as none, recent, aging or overdue."""
    days = days_since(last_visit, as_of)
    return (
        when(days.isNull(), "none")
        .when(days <= RECENT_DAYS, "recent")
        .when(days <= AGING_DAYS, "aging")
        .otherwise("overdue")
    )


def visit_label(last_visit: ColumnOrName) -> Column:
    """Format the last visit date as a map pin label, such as ``Mar 7, 2011``."""
    return coalesce(date_format(last_visit, "MMM d, yyyy"), lit("No visits recorded"))
