"""Exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def cast_to_total_type(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all totals, replacing null with 0."""
    return coalesce(amount, lit(0)).cast("decimal(28,2)")


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return cast_to_total_type(F.sum(amount))
