"""Tests for merging and maintaining slowly changing dimensions. All test data is synthetic."""

from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload import schemas
from starload.errors import InvalidExtractError, LoadOrderError
from starload.functions.dates import OPEN_END_DATE
from starload.jobs import JOBS
from starload.maintenance.dimensions import PRODUCT_KEY_MAP
from starload.maintenance.facts import compact_and_rekey
from starload.operators.dimension import Dimension
from starload.operators.history import build_history_from_extracts
from starload.operators.scd import merge_extract
from starload.plans.dimensions import load_dimension
from starload.plans.facts import rebuild_all_partitions
from starload.plans.warehouse import Warehouse, open_warehouse
from starload.quality.dimensions import find_integrity_violations
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.inputs import read_input
from starload.sources.tables import AppendTable, PartitionedTable, VersionedTable
from tests.shop import order_line
from tests.support import Stop, to_multiset, day, create_df, stop, write_inputs

DAYS = [day("2024-01-01"), day("2024-01-02"), day("2024-02-01")]
values = st.sampled_from(["a", "A", "a ", None])
extracts = st.dictionaries(
    st.integers(0, 24), st.tuples(values, values, values), min_size=15
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.tuples(extracts, extracts, extracts))
def test_incremental_merges_preserve_invariants_and_match_full_rebuild(
    spark, members_by_day
):
    dim_rows, snapshot_rows = [], []
    for load_day, members in zip(DAYS, members_by_day):
        rows = [
            (key, name, street, 1, city, "PA")
            for key, (name, street, city) in members.items()
        ]
        snapshot_rows += [(*row, load_day) for row in rows]
        extract = create_df(spark, schemas.CUSTOMER, rows + rows[:2])

        def run_merge(versions):
            dimension = create_df(spark, schemas.DIM_CUSTOMER, versions)
            return sorted(
                merge_extract(dimension, extract, CUSTOMERS, load_day).collect()
            )

        previous_rows, dim_rows = dim_rows, run_merge(dim_rows)
        assert [row.customer_sk for row in dim_rows] == list(
            range(1, len(dim_rows) + 1)
        )
        assert [row[:2] for row in dim_rows[: len(previous_rows)]] == [
            row[:2] for row in previous_rows
        ]
        open_members = [
            row.customer_number for row in dim_rows if row.expiry_date == OPEN_END_DATE
        ]
        assert sorted(open_members) == sorted(members)
    assert run_merge(dim_rows) == dim_rows

    sorted_rows = sorted(
        dim_rows, key=lambda row: (row.customer_number, row.effective_date)
    )
    for _, group in groupby(sorted_rows, key=lambda row: row.customer_number):
        history = list(group)
        assert [row.version for row in history] == list(range(1, len(history) + 1))
        assert all(a.expiry_date <= b.effective_date for a, b in pairwise(history))
        assert len({row.customer_name for row in history}) == 1
    snapshots = create_df(spark, schemas.CUSTOMER_SNAPSHOT, snapshot_rows)
    assert to_multiset(
        build_history_from_extracts(snapshots, CUSTOMERS, DAYS)
    ) == to_multiset(dim_rows)


@pytest.mark.parametrize("name", ["a", "b", "c", "e", None])
def test_merge_expires_only_open_rows_that_differ_from_extract(any_spark, name):
    dim_rows = [
        (key, 1, text, None, 1, DAYS[0], OPEN_END_DATE)
        for key, text in enumerate("acce", 1)
    ]
    extract = create_df(any_spark, schemas.PRODUCT, [(1, name, None)])
    versions = create_df(any_spark, schemas.DIM_PRODUCT, dim_rows)
    expected = [row if row[2] == name else (*row[:-1], DAYS[1]) for row in dim_rows]
    if name in ("b", None):
        expected.append((5, 1, name, None, 2, DAYS[1], OPEN_END_DATE))
    assert to_multiset(
        merge_extract(versions, extract, PRODUCTS, DAYS[1])
    ) == to_multiset(expected)


@pytest.mark.parametrize("bad_row", [(None, "Lamp", "Lighting"), (1, "Lamp", None)])
def test_load_rejects_null_or_conflicting_keys_without_writing(spark, folder, bad_row):
    table = Warehouse(folder).dim_product
    extract = create_df(spark, schemas.PRODUCT, [(1, "Lamp", "Lighting"), bad_row])
    with pytest.raises(InvalidExtractError):
        load_dimension(table, PRODUCTS, extract, DAYS[0])
    assert table.labels() == []


@pytest.mark.parametrize("load_day", [DAYS[0], OPEN_END_DATE])
def test_load_day_must_be_between_last_load_and_open_end_date(spark, folder, load_day):
    table = Warehouse(folder).dim_product
    extract = create_df(spark, schemas.PRODUCT, [(1, "Lamp", "Lighting")])
    load_dimension(table, PRODUCTS, extract, DAYS[1])
    with pytest.raises(LoadOrderError):
        load_dimension(table, PRODUCTS, extract, load_day)


def test_column_cannot_be_both_versioned_and_overwritten():
    with pytest.raises(ValueError, match="two roles"):
        Dimension("shop", "code", versioned=("town",), overwritten=("town",))


def test_merge_supports_custom_dimension(spark, tmp_path):
    snapshot_rows = [
        ("n1", "Ash", "Ann", DAYS[0]),
        ("n1", "Elm", "Bo", DAYS[1]),
        ("a2", "Oak", "", DAYS[1]),
    ]
    shops = create_df(
        spark,
        "code string, town string, manager string, snapshot_date date",
        snapshot_rows,
    )
    shops.write.parquet(str(tmp_path / "shop_snapshot.parquet"))
    dimension = Dimension("shop", "code", versioned=("town",), overwritten=("manager",))
    merged = JOBS["configured_dimension_merge"](
        spark, str(tmp_path), dimension=dimension
    )
    assert to_multiset(merged) == to_multiset(
        [
            (1, "n1", "Ash", "Bo", 1, DAYS[0], DAYS[1]),
            (2, "a2", "Oak", "", 1, DAYS[1], OPEN_END_DATE),
            (3, "n1", "Elm", "Bo", 2, DAYS[1], OPEN_END_DATE),
        ]
    )


def test_interval_repair_recovers_from_failure_without_losing_rows(
    spark, medium_data, folder, monkeypatch
):
    repair = JOBS["dimension_interval_repair"]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(VersionedTable, "publish", stop)
        repair(spark, medium_data, root=folder.path)
    repaired = repair(spark, medium_data, root=folder.path)

    assert (
        find_integrity_violations(repaired, CUSTOMERS)
        .filter("problem <> 'name_mismatch'")
        .isEmpty()
    )
    dropped = AppendTable(folder, "dim_customer_dropped", schemas.DIM_CUSTOMER).read()
    original = read_input(spark, medium_data, "dim_customer")
    assert not dropped.isEmpty()
    assert to_multiset(repaired.union(dropped).select("customer_sk")) == to_multiset(
        original.select("customer_sk")
    )


def test_compaction_collapses_unchanged_versions_and_writes_key_map(
    spark, medium_data, folder
):
    key_map = JOBS["dimension_version_compaction"](spark, medium_data, root=folder.path)
    compacted = Warehouse(folder).dim_product.read()
    version_cols = ["product_code", "version", "effective_date", "expiry_date"]
    assert compacted.count() < key_map.count()
    retained_versions = key_map.select("kept_sk", *version_cols).distinct()
    assert to_multiset(compacted.select("product_sk", *version_cols)) == to_multiset(
        retained_versions
    )
    assert to_multiset(
        AppendTable(folder, "dim_product_key_map", PRODUCT_KEY_MAP).read()
    ) == to_multiset(key_map)


def test_compaction_rekeys_both_fact_tables_on_retry(
    spark, folder, tmp_path, monkeypatch
):
    customer = (1, 1, None, None, None, None, None, 1, DAYS[0], OPEN_END_DATE)
    products = [
        (1, 10, "Lamp", None, 1, DAYS[0], DAYS[1]),
        (2, 20, "Desk", None, 1, DAYS[0], OPEN_END_DATE),
        (3, 10, "Lamp", None, 2, DAYS[1], OPEN_END_DATE),
    ]
    lines = [
        order_line(5, 1, 10, "2024-02-01", 10),
        order_line(5, 1, 20, "2024-02-01", 20),
    ]
    data_dir = write_inputs(
        tmp_path, dim_customer=[customer], dim_product=products, sales_order=lines
    )
    warehouse = open_warehouse(
        spark, data_dir, folder.path, "dim_customer", "dim_product"
    )
    rebuild_all_partitions(
        warehouse, read_input(spark, data_dir, "sales_order"), warehouse.timelines()
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(PartitionedTable, "replace_partitions", stop)
        compact_and_rekey(warehouse)
    compact_and_rekey(warehouse)
    sales = warehouse.fact_sales_order.read().select("product_sk", "order_amount")
    assert to_multiset(sales) == to_multiset([(1, 10), (2, 20)])
    pairs = warehouse.com_sales_order.read().drop("date_sk")
    assert to_multiset(pairs) == to_multiset([(1, 5, 1, 10, 2, 20, "2024-02-01")])


def test_rollback_reverts_load_and_allows_merging_earlier_days(
    spark, small_data, folder
):
    load = JOBS["product_dimension_load"]
    roll_back = JOBS["dimension_rollback"]
    load(spark, small_data, load_day=day("2024-03-05"), root=folder.path)
    restored = roll_back(
        spark, small_data, last_good_day=day("2024-02-29"), root=folder.path
    )
    assert to_multiset(restored) == to_multiset(
        read_input(spark, small_data, "dim_product")
    )
    assert to_multiset(load(spark, small_data, root=folder.path)) == to_multiset(
        load(spark, small_data)
    )


def test_inferred_members_are_inserted_once_with_null_attributes(
    spark, small_data, folder
):
    infer = JOBS["inferred_customer_members"]
    inserted = infer(spark, small_data, root=folder.path).collect()
    assert inserted and infer(spark, small_data, root=folder.path).isEmpty()
    placeholders = to_multiset((*row[:2], *[None] * 5, *row[2:5]) for row in inserted)
    original = to_multiset(read_input(spark, small_data, "dim_customer"))
    assert to_multiset(Warehouse(folder).dim_customer.read()) == original + placeholders


def test_name_overwrite_leaves_other_columns_unchanged(spark, small_data, folder):
    overwrite = JOBS["customer_name_overwrite"]
    assert not overwrite(spark, small_data, root=folder.path).isEmpty()
    assert overwrite(spark, small_data, root=folder.path).isEmpty()
    original = read_input(spark, small_data, "dim_customer").drop("customer_name")
    assert to_multiset(
        Warehouse(folder).dim_customer.read().drop("customer_name")
    ) == to_multiset(original)
