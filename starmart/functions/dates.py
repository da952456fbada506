"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(iso_text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal from an ISO string."""
    return F.lit(iso_text).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Truncate to the Monday of the week."""
    return F.trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(day_of(column), "month")


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from `start` to `end`, inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def days(count: int) -> Column:
    """Return an interval of exactly `count` 24-hour days."""
    return F.expr(f"INTERVAL {count:d} DAYS")


def completed_years(birth_column: str, as_of_column: str) -> Column:
    """Compute age in completed years, comparing month and day to the birthday."""
    before_birthday = F.month(as_of_column) * 100 + F.dayofmonth(
        as_of_column
    ) < F.month(birth_column) * 100 + F.dayofmonth(birth_column)
    return F.year(as_of_column) - F.year(birth_column) - before_birthday.cast("int")


def epoch_seconds(column: str) -> Column:
    """Return seconds since 1970-01-01 00:00:00 as a double, negative for earlier timestamps."""
    return (
        (F.col(column) - timestamp_literal("1970-01-01"))
        .cast("decimal(18, 6)")
        .cast("double")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_literal("1970-01-01") + F.make_dt_interval(
        secs=seconds.cast("decimal(18, 6)")
    )
