"""Slowly changing dimension (SCD) configuration, with helpers for querying its versions.

A dimension holds one row per version of a member. A version is valid from ``effective_date``
(inclusive) to ``expiry_date`` (exclusive), and is open while ``expiry_date`` is ``OPEN_END_DATE``.
"""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, regexp_extract, struct, zeroifnull

from starload.functions.dates import OPEN_END_DATE


class KeyMode(StrEnum):
    """Strategy for assigning a surrogate key to a new version."""

    SEQUENCE = "sequence"
    NATURAL = "natural"


@dataclass(frozen=True)
class Dimension:
    """SCD configuration that defines how source changes are applied to a dimension.

    A change in a ``versioned`` column starts a new version (type 2). A change in an
    ``overwritten`` column is applied to all versions (type 1). Any other attribute keeps its
    stored value until the next version. With ``KeyMode.SEQUENCE`` every version has a unique
    surrogate key; with ``KeyMode.NATURAL`` all versions of a member share its natural ``key``.
    """

    name: str
    key: str
    versioned: tuple[str, ...] = ()
    overwritten: tuple[str, ...] = ()
    key_mode: KeyMode = KeyMode.SEQUENCE

    def __post_init__(self) -> None:
        columns = [self.key, *self.versioned, *self.overwritten]
        if len(set(columns)) < len(columns):
            raise ValueError(
                f"a column of the {self.name} dimension has two roles: {columns}"
            )

    @property
    def surrogate_key(self) -> str:
        """The name of the surrogate key column that facts reference."""
        return f"{self.name}_sk"

    @property
    def table_name(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"


def is_open() -> Column:
    """Return a predicate matching open (current) versions."""
    return expr(f"expiry_date = DATE '{OPEN_END_DATE}'")


def has_nonempty_interval() -> Column:
    """Return a predicate matching versions that are valid for at least one day."""
    return expr("effective_date < expiry_date")


def valid_on(day: Column | date) -> Column:
    """Return a predicate matching versions that are valid on ``day``."""
    return (col("effective_date") <= day) & (col("expiry_date") > day)


def with_fact_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """In ``KeyMode.NATURAL``, replace stored surrogate keys with the natural keys facts use."""
    if dimension.key_mode == KeyMode.SEQUENCE:
        return versions
    return versions.withColumn(dimension.surrogate_key, col(dimension.key))


def version_number(versions: DataFrame) -> Column:
    """Return ``version`` as an integer. Strings like ``2`` or ``2.0`` are parsed; others give 0."""
    if dict(versions.dtypes)["version"] != "string":
        return col("version")
    return zeroifnull(
        regexp_extract("version", r"\A([0-9]{1,9})(\.0)?\z", 1).try_cast("int")
    )


def get_latest_versions(
    versions: DataFrame, dimension: Dimension, by: str = "effective_date"
) -> DataFrame:
    """Return each member's latest version, open or not, ordered by ``by`` then surrogate key."""
    value_columns = [name for name in versions.columns if name != dimension.key]
    latest = max_by(struct(*value_columns), struct(by, dimension.surrogate_key))
    return (
        versions.groupBy(dimension.key)
        .agg(latest.alias("last"))
        .select(dimension.key, "last.*")
    )
