"""Merge a full extract into a slowly changing dimension (SCD).

An extract is a full snapshot, so a missing key is treated as a deletion. Values are compared
exactly, using null-safe equality.

The dimension and extract are compared in a single aggregation, so partial aggregation collapses
hot keys and heavily duplicated rows before the shuffle. Only changed members are returned. There
are usually few, so the dimension is then rewritten in a scan without another shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from starload.errors import InvalidExtractError, LoadOrderError
from starload.functions.dates import OPEN_END_DATE
from starload.operators.dimension import Dimension, KeyMode, is_open, version_number
from starload.operators.lookup import (
    Lookup,
    size_in_bytes_agg,
    lookup_joins,
    measure_bytes,
)
from starload.operators.ordering import get_max_key, number_rows
from starload.runtime import materialize, run_concurrently


def merge_extract(
    dim_df: DataFrame,
    extract_df: DataFrame,
    dimension: Dimension,
    load_day: date,
    max_retired_key: int | None = None,
) -> DataFrame:
    """Merge an extract and return the full updated dimension. The merge is idempotent.

    New surrogate keys are greater than all existing keys and ``max_retired_key``.

    Raises:
        InvalidExtractError: the extract has a null key, or duplicate keys with conflicting values.
    """
    if load_day >= OPEN_END_DATE:
        raise LoadOrderError(
            f"the load day must be before {OPEN_END_DATE}, not {load_day}"
        )
    diff = DimensionDiff.between(dim_df, extract_df, dimension)
    inserts_df = assign_surrogate_keys(
        diff.next_versions(load_day), dim_df, dimension, max_retired_key
    )
    inserts_df = inserts_df.withColumn(
        "version", col("version").cast(dim_df.schema["version"].dataType)
    )
    return diff.revised_versions(load_day).unionByName(
        inserts_df.select(dim_df.columns)
    )


def assign_surrogate_keys(
    inserts_df: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    max_retired_key: int | None = None,
) -> DataFrame:
    """Assign surrogate keys to new rows. Sequence keys are assigned in natural key order."""
    key = dimension.key
    surrogate_key = dimension.surrogate_key
    if dimension.key_mode == KeyMode.NATURAL:
        return inserts_df.withColumn(surrogate_key, col(key))
    numbered_df, max_key = run_concurrently(
        inserts_df.sparkSession,
        lambda: number_rows(inserts_df, [key], surrogate_key),
        lambda: get_max_key(dim_df, surrogate_key),
    )
    if max_retired_key is not None:
        max_key = max(max_key, max_retired_key)
    return numbered_df.withColumn(surrogate_key, col(surrogate_key) + max_key)


@dataclass(frozen=True)
class DimensionDiff:
    """The members that differ between a dimension and an extract.

    ``members`` has one row per changed member, with the extract values in ``_source_<column>``
    (null if the member is not in the extract), the highest existing version in ``_highest``, and
    whether a new version is required in ``_needs_version``.
    """

    versions: DataFrame
    dimension: Dimension
    members: DataFrame
    size_bytes: int

    @classmethod
    def between(
        cls, dim_df: DataFrame, extract_df: DataFrame, dimension: Dimension
    ) -> Self:
        """Diff a dimension against an extract, rejecting extracts with null or conflicting keys."""
        key = dimension.key
        members_df = materialize(_find_changed_members(dim_df, extract_df, dimension))
        invalid_count, sample_key, unresolved_count, size_bytes = members_df.select(
            expr("count_if(_is_invalid)"),
            expr(f"min(`{key}`) FILTER (WHERE _is_invalid)"),
            expr("count_if(_needs_version IS NULL)"),
            size_in_bytes_agg(members_df),
        ).first()
        if invalid_count:
            raise InvalidExtractError(
                f"the {dimension.name} extract has {invalid_count} null or conflicting "
                f"value(s) of {key}, such as {sample_key}"
            )
        if unresolved_count:
            members_df = cls(
                dim_df, dimension, members_df, size_bytes
            )._decide_by_open_rows()
        return cls(dim_df, dimension, members_df, size_bytes)

    def next_versions(self, load_day: date) -> DataFrame:
        """Return rows to insert for new, changed and reactivated members, without surrogate keys."""
        source_cols = [
            name for name in self.members.columns if name.startswith("_source_")
        ]
        return self.members.filter("_needs_version").selectExpr(
            *(f"`{name}` AS `{name.removeprefix('_source_')}`" for name in source_cols),
            "coalesce(_highest, 0) + 1 AS version",
            f"DATE '{load_day}' AS effective_date",
            f"DATE '{OPEN_END_DATE}' AS expiry_date",
            "_highest IS NULL AS is_new_member",
        )

    def revised_versions(self, load_day: date) -> DataFrame:
        """Return all existing rows with outdated versions expired and Type 1 updates applied."""
        expiry_date = when(self._is_outdated(), lit(load_day)).otherwise(
            col("expiry_date")
        )
        return self._updated({"expiry_date": expiry_date, **self._overwrites()})

    def overwritten_versions(self) -> DataFrame:
        """Return all existing rows with only Type 1 updates applied."""
        return self._updated(self._overwrites())

    def stale_versions(self) -> DataFrame:
        """Return existing rows that need a Type 1 update, with new values in ``new_<column>``."""
        type1_cols = self.dimension.overwritten
        stale_df = self._beside_source(self.versions, "inner").filter(self._is_stale())
        new_value_exprs = [f"`_source_{name}` AS `new_{name}`" for name in type1_cols]
        return stale_df.selectExpr(*self.versions.columns, *new_value_exprs)

    def actions(self, load_day: date) -> DataFrame:
        """Preview the merge, returning one row per version and ``action``.

        Existing versions get ``expire_deleted``, ``expire_changed`` or ``overwrite``. New rows
        get ``add_member`` or ``add_version``, and have no surrogate key yet.
        """
        key = self.dimension.key
        surrogate_key = self.dimension.surrogate_key
        expire_action = when(_matches_source([key]), "expire_changed").otherwise(
            "expire_deleted"
        )
        overwrite_action = when(self._is_stale(), "overwrite")
        actions = array(when(self._is_outdated(), expire_action), overwrite_action)
        updates_df = self._beside_source(self.versions, "inner").select(
            key,
            "version",
            surrogate_key,
            explode(array_compact(actions)).alias("action"),
        )
        inserts_df = self.next_versions(load_day).selectExpr(
            key, "version", "if(is_new_member, 'add_member', 'add_version') AS action"
        )
        return updates_df.unionByName(inserts_df, allowMissingColumns=True)

    def _beside_source(self, dim_df: DataFrame, how: str) -> DataFrame:
        changes_lookup = Lookup(
            self.members,
            [self.dimension.key],
            table_bytes=self.size_bytes,
            recurring=True,
        )
        return lookup_joins(dim_df, [changes_lookup], how)

    def _updated(self, column_updates: dict[str, Column]) -> DataFrame:
        updated_df = self._beside_source(self.versions, "left").withColumns(
            column_updates
        )
        return updated_df.selectExpr(*self.versions.columns)

    def _is_outdated(self) -> Column:
        compare_cols = [self.dimension.key, *self.dimension.versioned]
        return is_open() & isnotnull("_highest") & ~_matches_source(compare_cols)

    def _is_stale(self) -> Column:
        key = self.dimension.key
        return _matches_source([key]) & ~_matches_source(
            [key, *self.dimension.overwritten]
        )

    def _overwrites(self) -> dict[str, Column]:
        return {
            name: expr(
                f"if(`_source_{self.dimension.key}` IS NULL, `{name}`, `_source_{name}`)"
            )
            for name in self.dimension.overwritten
        }

    def _decide_by_open_rows(self) -> DataFrame:
        """Return ``members`` with null ``_needs_version`` resolved by checking each open row."""
        key = self.dimension.key
        unresolved_df = self.members.filter("_needs_version IS NULL")
        unresolved_diff = replace(
            self, members=unresolved_df, size_bytes=measure_bytes(unresolved_df)
        )
        open_df = unresolved_diff._beside_source(
            self.versions.filter(is_open()), "inner"
        )
        matched_df = open_df.filter(~self._is_outdated()).selectExpr(
            key, "true AS _is_matched"
        )
        needs_version = expr("coalesce(_needs_version, _is_matched IS NULL)")
        lookup = Lookup(
            matched_df.distinct(),
            [key],
            table_bytes=unresolved_diff.size_bytes,
            recurring=True,
        )
        joined_df = lookup_joins(self.members, [lookup], "left")
        return materialize(
            joined_df.withColumn("_needs_version", needs_version).drop("_is_matched")
        )


def _matches_source(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"`{name}` <=> `_source_{name}`" for name in columns))


def _find_changed_members(
    dim_df: DataFrame, extract_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Aggregate each member to its min and max values and return the members that changed.

    A member's rows are identical if and only if their min and max are equal. One case is left
    unresolved, with ``_needs_version`` set to null: corrupt data has left the member with several
    distinct open rows, and the extract values fall strictly between their min and max.
    """

    def build_struct_sql(columns: Sequence[str], prefix: str = "") -> str:
        return f"struct({', '.join(f'{prefix}`{name}`' for name in columns)})"

    key = dimension.key
    target_df = dim_df.select(
        key,
        version_number(dim_df).alias("version"),
        when(is_open(), expr(build_struct_sql(dimension.versioned))).alias("open"),
        expr(build_struct_sql(dimension.overwritten)).alias("overwritten"),
    )
    source_df = extract_df.selectExpr(
        f"`{key}`", f"{build_struct_sql(extract_df.columns)} AS source"
    )
    min_max_aggs = [
        expr(f"{agg_func}({name}) AS {agg_func}_{name}")
        for name in ("open", "overwritten", "source")
        for agg_func in ("min", "max")
    ]
    members_df = (
        target_df.unionByName(source_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("version").alias("_highest"), *min_max_aggs)
    )
    source_type2 = build_struct_sql(dimension.versioned, prefix="max_source.")
    source_type1 = build_struct_sql(dimension.overwritten, prefix="max_source.")
    is_up_to_date = f"""
        if(max_source IS NULL, max_open IS NULL,
            `{key}` IS NOT NULL AND min_source = max_source
            AND min_open <=> {source_type2} AND max_open <=> {source_type2}
            AND min_overwritten <=> {source_type1} AND max_overwritten <=> {source_type1})
    """
    needs_version = f"""
        CASE
            WHEN max_source IS NULL OR min_open = {source_type2} OR max_open = {source_type2} THEN false
            WHEN min_open < {source_type2} AND {source_type2} < max_open THEN NULL
            ELSE true
        END
    """
    return members_df.filter(f"NOT {is_up_to_date}").selectExpr(
        f"`{key}`",
        *(f"max_source.`{name}` AS `_source_{name}`" for name in extract_df.columns),
        "_highest",
        f"{needs_version} AS _needs_version",
        f"`{key}` IS NULL OR min_source <> max_source AS _is_invalid",
    )
