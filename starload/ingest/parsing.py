"""Parsing and validation of raw import files. Malformed lines never fail a job.

Each parser preserves its input columns and adds a ``status`` column and the record's typed
columns. The typed columns are populated for ``ok`` lines and null otherwise.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from starload import schemas
from starload.functions.text import (
    CONTROL_A,
    NULL_FIELD,
    TAB,
    matches_pattern,
    split_fields,
)

OK = "ok"

# Valid field formats. Fields are neither quoted nor trimmed.
ID_PATTERN = "[0-9]{1,18}"
ZIP_PATTERN = "[0-9]{1,9}"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.0)?"
)
AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
ORDER_FIELD_PATTERNS = {
    "order_number": ID_PATTERN,
    "customer_number": ID_PATTERN,
    "product_code": ID_PATTERN,
    "order_date": TIMESTAMP_PATTERN,
    "entry_date": TIMESTAMP_PATTERN,
    "order_amount": AMOUNT_PATTERN,
}


def split_lines(lines: DataFrame, separator: str, schema: StructType) -> DataFrame:
    """Add a string column per schema field and a ``has_all_fields`` field-count check."""
    # A generator is evaluated once, whereas a plain expression is inlined into every filter on it.
    split_df = lines.withColumn(
        "_fields", explode(array(split_fields("line_text", separator)))
    )
    field_exprs = [
        f"nullif(get(_fields, {index}), r'{NULL_FIELD}') AS {name}"
        for index, name in enumerate(schema.names)
    ]
    has_all_fields = f"array_size(_fields) <=> {len(schema)} AS has_all_fields"
    return split_df.selectExpr(*lines.columns, has_all_fields, *field_exprs)


def parse_orders(lines: DataFrame) -> DataFrame:
    """Parse order lines. Status is ``field_count``, ``bad_value``, ``missing_value`` or ``ok``."""
    schema = schemas.SALES_ORDER
    format_checks = [
        ~matches_pattern(name, pattern)
        for name, pattern in ORDER_FIELD_PATTERNS.items()
    ]
    timestamp_checks = [
        expr(f"{name} IS NOT NULL AND try_cast({name} AS TIMESTAMP_NTZ) IS NULL")
        for name in ("order_date", "entry_date")
    ]
    failure_conditions = {
        "field_count": ~col("has_all_fields"),
        "bad_value": reduce(or_, format_checks + timestamp_checks),
        "missing_value": expr(" OR ".join(f"{name} IS NULL" for name in schema.names)),
    }
    return _cast_to_schema(
        _with_status(split_lines(lines, TAB, schema), failure_conditions), schema
    )


def parse_customers(lines: DataFrame) -> DataFrame:
    """Parse customer lines. Status is ``field_count``, ``bad_key``, ``bad_zip`` or ``ok``."""
    schema = schemas.CUSTOMER
    failure_conditions = {
        "field_count": ~col("has_all_fields"),
        "bad_key": _is_invalid_key("customer_number"),
        "bad_zip": ~matches_pattern("customer_zip_code", ZIP_PATTERN),
    }
    return _cast_to_schema(
        _with_status(split_lines(lines, TAB, schema), failure_conditions), schema
    )


def parse_products(lines: DataFrame) -> DataFrame:
    """Parse product lines. Status is ``wrong_separator``, ``field_count``, ``bad_key`` or ``ok``."""
    schema = schemas.PRODUCT
    is_tab_delimited = array_size(split_fields("line_text", TAB)) == len(schema)
    failure_conditions = {
        "wrong_separator": ~col("line_text").contains(CONTROL_A) & is_tab_delimited,
        "field_count": ~col("has_all_fields"),
        "bad_key": _is_invalid_key("product_code"),
    }
    return _cast_to_schema(
        _with_status(split_lines(lines, CONTROL_A, schema), failure_conditions), schema
    )


def flag_duplicate_keys(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Flag all but the first ``ok`` line per key (the schema's first column) as ``duplicate``."""
    valid_df = parsed_df.filter(col("status") == OK)
    first_lines_df = valid_df.groupBy(schema.names[0]).agg(
        F.min("line_id").alias("line_id")
    )
    # Force a sort-merge join: line IDs compress so well that Spark would underestimate their size.
    flags_df = first_lines_df.selectExpr("line_id", "true AS is_first").hint("merge")
    # Join on the unique line ID instead of the key to avoid skew from heavily duplicated keys.
    flagged_df = parsed_df.join(flags_df, "line_id", "left")
    status = expr(f"if(status = '{OK}' AND is_first IS NULL, 'duplicate', status)")
    return _cast_to_schema(
        flagged_df.withColumn("status", status).drop("is_first"), schema
    )


def first_failed_check(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or ``ok`` if none is."""
    return coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items()),
        lit(OK),
    )


def _is_invalid_key(column: str) -> Column:
    return col(column).isNull() | ~matches_pattern(column, ID_PATTERN)


def _with_status(
    split_df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    return split_df.withColumn("status", first_failed_check(failure_conditions)).drop(
        "has_all_fields"
    )


def _cast_to_schema(validated_df: DataFrame, schema: StructType) -> DataFrame:
    passthrough_cols = [
        name for name in validated_df.columns if name not in schema.names
    ]
    cast_exprs = [
        f"if(status = '{OK}', try_cast({f.name} AS {f.dataType.simpleString()}), NULL) AS {f.name}"
        for f in schema
    ]
    return validated_df.selectExpr(*passthrough_cols, *cast_exprs)
