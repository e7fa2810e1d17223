"""Date, TIMESTAMP_NTZ and date dimension helpers, all independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    trunc,
    year,
)

CALENDAR_START = date(2010, 1, 1)
# Sentinel expiry date for current dimension versions, and the last day of the date dimension.
OPEN_END_DATE = date(2050, 1, 1)
ONE_DAY = timedelta(days=1)


def parse_day(day: date | str) -> date:
    """Parse a ``YYYY-MM-DD`` string (leading zeros optional). Dates are returned unchanged."""
    return day if isinstance(day, date) else datetime.strptime(day, "%Y-%m-%d").date()


def get_load_day(run_date: date | None = None) -> date:
    """Return the business date to load: the day before ``run_date``, which defaults to today."""
    return (run_date or date.today()) - ONE_DAY


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + ONE_DAY * offset for offset in range((end - start).days + 1)]


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def in_time_range(column: str, start: date, end: date) -> Column:
    """Check ``start <= column < end``, comparing the raw column to allow predicate pushdown."""
    value = col(column)
    return (value >= timestamp_literal(start)) & (value < timestamp_literal(end))


def is_on_day(column: str, day: date) -> Column:
    """Check whether a timestamp falls on ``day``."""
    return in_time_range(column, day, day + ONE_DAY)


def truncate_to_day(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(truncate_to_day(column), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour without ``date_trunc``, which uses the session time zone."""
    return truncate_to_day(column).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(column)
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds between two TIMESTAMP_NTZ columns, truncated toward zero."""
    return (col(end_col) - col(start_col)).cast("bigint")


def date_key(day: str) -> Column:
    """Compute a date's surrogate key. Keys are day offsets, so facts need no lookup join."""
    return datediff(day, lit(CALENDAR_START)) + 1


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = OPEN_END_DATE
) -> DataFrame:
    """Build the date dimension from ``start`` to ``end``, inclusive; empty if ``start > end``."""
    offsets_df = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    dates_df = offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias("date")
    )
    return dates_df.select(
        date_key("date").alias("date_sk"),
        "date",
        month("date").cast("tinyint").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        quarter("date").cast("tinyint").alias("quarter"),
        year("date").alias("year"),
    )
