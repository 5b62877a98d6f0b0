"""Timestamp and calendar expressions that are independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

AGE_BASE_YEAR = 2026
# Inclusive (min, max) age in years for each account age category.
AGE_CATEGORIES = {
    "Recent": (0, 1),
    "Short-term": (2, 3),
    "Mid-term": (4, 6),
    "Long-term": (7, 10),
}


def timestamp_literal(timestamp: datetime | int) -> Column:
    """Build a timestamp literal from epoch microseconds or a datetime. Naive datetimes are treated as UTC."""
    if isinstance(timestamp, datetime):
        timestamp = (
            timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH
        ) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(timestamp))


def year_month(year: Column, month: Column) -> Column:
    """Format a year and month, e.g. '2019-06'. Return null unless the year is 1-9999 and the month is 1-12."""
    label = F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )
    return F.when(year.between(1, 9999) & month.between(1, 12), label)


def year_quarter(year: Column, quarter: Column) -> Column:
    """Format a year and quarter, e.g. '2024-3'. Return null if either input is null."""
    return F.concat(year.cast("string"), F.lit("-"), quarter.cast("string"))


def age_category(created_year: Column, base_year: int = AGE_BASE_YEAR) -> Column:
    """Return the account age category as of `base_year`, or 'Unknown' for a null or out-of-range year."""
    cases = (
        F.when(created_year.between(base_year - max_age, base_year - min_age), label)
        for label, (min_age, max_age) in AGE_CATEGORIES.items()
    )
    return F.coalesce(*cases, F.lit("Unknown"))
