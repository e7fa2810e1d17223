"""Generate pairs of rows with different items within a group, such as products in an order.

Groups of up to ``spark.starload.pairRows`` rows use a plain self-join. Larger groups are split
into blocks of that size, and each pair of blocks forms a tile that can be joined independently.
A hot item gets dedicated blocks, which are not joined to each other. This keeps the work evenly
distributed and proportional to the number of pairs returned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, count, expr, sort_array, struct

from starload import limits
from starload.operators.copies import READ_POSITION, replicate_rows, with_read_position
from starload.operators.lookup import lookup_join, measure_bytes
from starload.runtime import repartition_by_row_count, materialize


def generate_pairs(
    df: DataFrame,
    group_by: Sequence[str],
    item_col: str,
    largest_group: int | None = None,
    layout: Sequence[str] = (),
    work_rows: int = 0,
) -> DataFrame:
    """Return all row pairs within each group where ``item1 < item2``.

    Duplicate rows produce duplicate pairs. The result has the grouping columns, plus every other
    column twice, with the suffixes ``1`` and ``2``.

    Args:
        largest_group: a known upper bound on group size, which avoids counting rows per group.
        layout: a subset of the grouping columns to partition the output by. The input is
            repartitioned before pairing, which avoids shuffling the pairs.
        work_rows: the estimated total of input rows and output pairs, used to size partitions.
    """
    limit = limits.get_max_pair_rows(df.sparkSession)
    group_sizes = df.groupBy(*group_by).agg(count("*").alias("_size"))
    if largest_group is None:
        largest_group = group_sizes.agg(F.max("_size")).first()[0] or 0
    if largest_group <= limit and layout:
        partitioned = repartition_by_row_count(
            df.repartition(*layout), work_rows, *layout
        )
        return _pair_small_groups(partitioned, group_by, item_col)
    if largest_group <= limit:
        shuffled = repartition_by_row_count(df, work_rows, *group_by)
        return _join_pairs(
            _suffix_columns(shuffled, group_by, 1),
            _suffix_columns(shuffled, group_by, 2),
            group_by,
            item_col,
        )

    large_groups = materialize(group_sizes.filter(f"_size > {limit}").drop("_size"))
    size_bytes = measure_bytes(large_groups)
    small_df, large_df = (
        lookup_join(df, large_groups, group_by, how, table_bytes=size_bytes)
        for how in ("left_anti", "left_semi")
    )
    tiled = _pair_in_tiles(materialize(large_df), group_by, item_col, limit)
    return generate_pairs(
        small_df, group_by, item_col, limit, layout, work_rows
    ).unionByName(tiled)


def generate_incremental_pairs(
    new_df: DataFrame, old_df: DataFrame, group_by: Sequence[str], item_col: str
) -> DataFrame:
    """Pair rows in ``new_df`` with each other and with ``old_df``, as in ``generate_pairs``.

    Old rows are not paired with each other again, so the cost of a late-arriving row is linear in
    its group size. Both inputs must come from files or a checkpoint; see ``tiled_join``.
    """
    value_cols = [name for name in new_df.columns if name not in group_by]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*group_by, struct(*value_cols).alias(name))

    joined = tiled_join(
        pack_values(new_df, "_new"), pack_values(old_df, "_old"), group_by
    )
    is_new_first = f"_new.`{item_col}` < _old.`{item_col}`"
    sides = {1: f"if({is_new_first}, _new, _old)", 2: f"if({is_new_first}, _old, _new)"}
    cross_pairs = joined.filter(f"_new.`{item_col}` <> _old.`{item_col}`").selectExpr(
        *group_by,
        *(
            f"{side}.`{name}` AS `{name}{n}`"
            for n, side in sides.items()
            for name in value_cols
        ),
    )
    return generate_pairs(new_df, group_by, item_col).unionByName(cross_pairs)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames whose keys may be skewed on either or both sides.

    The rows of a hot key are split into blocks, and each pair of left and right blocks is joined
    independently. Both inputs must come from files or a checkpoint, with no shuffle in between.
    """
    spark = left.sparkSession
    limit = limits.get_max_pair_rows(spark)
    all_keys = left.selectExpr(*keys, "true AS _first").union(
        right.selectExpr(*keys, "false")
    )
    grids = all_keys.groupBy(*keys).agg(
        expr(f"ceil(count_if(_first) / {limit}) AS _rows"),
        expr(f"ceil(count_if(NOT _first) / {limit}) AS _columns"),
    )
    grids = materialize(grids.filter("greatest(_rows, _columns) > 1"))
    size_bytes = measure_bytes(grids)
    if not size_bytes:
        return left.join(right, list(keys))
    tile_keys = [*keys, "_row", "_column"]

    def partition_by_tile(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        joined = lookup_join(
            with_read_position(df), grids, keys, "left", table_bytes=size_bytes
        )
        matched = joined.fillna(1, ["_rows", "_columns"]).filter(f"{replica_axis}s > 0")
        replicated = matched.selectExpr(
            *df.columns,
            f"pmod(xxhash64({READ_POSITION}), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
        )
        return replicated.repartition(limits.get_shuffle_partitions(spark), *tile_keys)

    tiled = partition_by_tile(left, "_row", "_column").join(
        partition_by_tile(right, "_column", "_row").hint("merge"), tile_keys
    )
    return tiled.drop("_row", "_column")


def _suffix_columns(df: DataFrame, exclude: Sequence[str], suffix: int) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{name}{suffix}" for name in df.columns)
    )


def _join_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    # A sort-merge join reuses the shuffle exchange when both sides have the same rows and columns.
    return left.join(right.hint("merge"), list(keys)).filter(
        f"`{item_col}1` < `{item_col}2`"
    )


def _pair_small_groups(
    df: DataFrame, group_by: Sequence[str], item_col: str
) -> DataFrame:
    """Pair rows in small groups by aggregation, which unlike a join keeps a coarser partitioning."""
    value_cols = [
        item_col,
        *(name for name in df.columns if name not in (*group_by, item_col)),
    ]
    members = sort_array(collect_list(struct(*value_cols))).alias("_members")
    return (
        df.groupBy(*group_by)
        .agg(members)
        .selectExpr("*", "posexplode(_members) AS (_place, _1)")
        .selectExpr(
            *group_by,
            "_1",
            "explode(slice(_members, _place + 2, size(_members))) AS _2",
        )
        .filter(f"_1.`{item_col}` < _2.`{item_col}`")
        .selectExpr(
            *group_by,
            *(f"_{n}.`{name}` AS `{name}{n}`" for n in (1, 2) for name in value_cols),
        )
    )


def _pair_in_tiles(
    df: DataFrame, group_by: Sequence[str], item_col: str, block_size: int
) -> DataFrame:
    layout = materialize(_block_layout(df, group_by, item_col, block_size))
    with_blocks = lookup_join(
        with_read_position(df), layout, [*group_by, item_col]
    ).withColumns(
        {
            "_own": expr(f"_first + pmod(xxhash64({READ_POSITION}), _width)"),
            "_partners": expr("_blocks - _exclusive"),
        }
    )
    replicated = replicate_rows(with_blocks, "_partners", "_copy")
    other_block = "if(_copy < _first, _copy, _copy + _exclusive)"
    tile_keys = [*group_by, "_row", "_column"]
    # Use a fixed partition count, because AQE would coalesce partitions based on their small input.
    num_tasks = limits.get_shuffle_partitions(df.sparkSession)

    def partition_by_tile(row_expr: str, col_expr: str, suffix: int) -> DataFrame:
        tiled = replicated.selectExpr(
            *df.columns, f"{row_expr} AS _row", f"{col_expr} AS _column"
        )
        return _suffix_columns(tiled, tile_keys, suffix).repartition(
            num_tasks, *tile_keys
        )

    pairs = _join_pairs(
        partition_by_tile("_own", other_block, 1),
        partition_by_tile(other_block, "_own", 2),
        tile_keys,
        item_col,
    )
    return pairs.drop("_row", "_column")


def _block_layout(
    df: DataFrame, group_by: Sequence[str], item_col: str, block_size: int
) -> DataFrame:
    """Assign each item a range of ``_width`` blocks, starting at ``_first``, for its rows.

    A group's ``_blocks`` start with those shared by items that are not hot. ``_exclusive`` is the
    number of blocks dedicated to an item. Each window partition holds only a group's distinct
    items, so it grows with the square root of the pair count.
    """
    window = Window.partitionBy(*group_by)
    exclusive_blocks = expr(f"if(_size > {block_size}, ceil(_size / {block_size}), 0)")
    shared_blocks = ceil(
        F.sum(expr("if(_exclusive = 0, _size, 0)")).over(window) / block_size
    )
    item_counts = df.groupBy(*group_by, item_col).agg(count("*").alias("_size"))
    block_counts = item_counts.withColumn("_exclusive", exclusive_blocks).withColumns(
        {
            "_shared": shared_blocks,
            "_exclusive_so_far": F.sum("_exclusive").over(window.orderBy(item_col)),
            "_exclusive_in_all": F.sum("_exclusive").over(window),
        }
    )
    return block_counts.selectExpr(
        *group_by,
        item_col,
        "_exclusive",
        "if(_exclusive = 0, 0, _shared + _exclusive_so_far - _exclusive) AS _first",
        "if(_exclusive = 0, _shared, _exclusive) AS _width",
        "_shared + _exclusive_in_all AS _blocks",
    )
