"""Tests for sequences of loads and maintenance operations on one warehouse, using synthetic data."""

import shutil
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from starload import schemas
from starload.errors import (
    ForeignTableError,
    InvalidExtractError,
    LoadOrderError,
    StarloadError,
)
from starload.functions.dates import ONE_DAY, OPEN_END_DATE, date_range
from starload.jobs import JOBS
from starload.maintenance import facts as fact_maintenance
from starload.maintenance.facts import compact_and_rekey, repair_pairs
from starload.maintenance.replay import order_quarantine, replay_quarantine
from starload.maintenance.rollback import roll_back_warehouse
from starload.maintenance.small_files import compact_partitions
from starload.operators.dimension import KeyMode
from starload.plans.catalog_tables import WarehouseCatalog
from starload.plans.daily import DailyLoad, StagedData, catch_up
from starload.plans.logs import LoadLog
from starload.plans.natural_keys import read_facts_with_versions
from starload.plans.warehouse import Warehouse
from starload.sources.catalog import Database
from starload.sources.folders import Folder
from starload.streaming.facts import streaming_fact_table
from tests import shop
from tests.shop import JANUARY, MARCH, MARCH_DATE_KEY, order_line
from tests.support import Stop, to_multiset, day, create_df, stop, write_inputs

FIRST, SECOND, THIRD = date_range(MARCH, MARCH + 2 * ONE_DAY)
FEBRUARY = day("2018-02-01")
ALDER_CUSTOMER = (1, "Alder", "1 Way", 1, "York", "PA")


def staged(spark, load_day, product_codes, customer=ALDER_CUSTOMER) -> StagedData:
    """Build staged data with one customer, the given products, and one order for all of them."""
    lines = [
        order_line(load_day.day, 1, code, str(load_day), code) for code in product_codes
    ]
    return StagedData(
        create_df(spark, schemas.CUSTOMER, [customer]),
        create_df(
            spark, schemas.PRODUCT, [(code, "Lamp", "Light") for code in product_codes]
        ),
        create_df(spark, schemas.SALES_ORDER, lines),
    )


def list_data_files(folder: Folder) -> set[Path]:
    return set(Path(folder.path).glob("**/part-*"))


@pytest.fixture(scope="module")
def first_night(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("first") / "warehouse")
    DailyLoad(
        Warehouse(Folder(spark, path)), staged(spark, FIRST, [10, 20]), FIRST
    ).run()
    return path


@pytest.fixture
def loaded(spark, first_night, tmp_path):
    def copy_warehouse(name: str = "warehouse") -> Warehouse:
        return Warehouse(
            Folder(spark, str(shutil.copytree(first_night, tmp_path / name)))
        )

    return copy_warehouse


def test_load_between_compactions_preserves_fact_product_references(
    spark, folder, monkeypatch
):
    warehouse = Warehouse(folder)
    versions = [
        (1, 10, "Lamp", "Light", 1, JANUARY, FEBRUARY),
        (2, 10, "Lamp", "Light", 2, FEBRUARY, OPEN_END_DATE),
    ]
    existing_facts = [(9, 1, 2, 2954, Decimal(10), str(FEBRUARY))]
    warehouse.adopt(
        dim_product=create_df(spark, schemas.DIM_PRODUCT, versions),
        fact_sales_order=create_df(spark, schemas.FACT_SALES_ORDER, existing_facts),
    )
    load = DailyLoad(warehouse, staged(spark, FIRST, [10, 20]), FIRST)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(fact_maintenance, "rekey_products", stop)
        compact_and_rekey(warehouse)
    with pytest.raises(LoadOrderError, match="compaction-1 is unfinished"):
        load.run()

    compact_and_rekey(warehouse)
    load.run()
    compact_and_rekey(warehouse)
    sales_df = warehouse.sales().select("order_number", "product_code", "order_amount")
    assert to_multiset(sales_df) == to_multiset([(9, 10, 10), (1, 10, 10), (1, 20, 20)])
    pairs_df = warehouse.com_sales_order.read()
    assert to_multiset(pairs_df) == to_multiset(
        [(MARCH_DATE_KEY, 1, 1, 1, 10, 3, 20, str(FIRST))]
    )


def test_rollback_and_catch_up_match_history_without_bad_load(
    spark, loaded, tmp_path, monkeypatch
):
    def stage_valid_data(load_day) -> StagedData:
        return staged(spark, load_day, [10, 20, 40])

    clean_warehouse = loaded("clean")
    warehouse = loaded()
    first_load_tables = shop.read_warehouse_tables(warehouse)
    first_load_files = list_data_files(warehouse.fact_sales_order.folder)
    bad_data = staged(
        spark, SECOND, [5, 10, 30], customer=(1, "Wrong", "9 Way", 1, "York", "PA")
    )
    DailyLoad(warehouse, bad_data, SECOND).run()
    with pytest.raises(LoadOrderError, match="roll back the whole warehouse"):
        data_dir = write_inputs(tmp_path / "inputs")
        JOBS["dimension_rollback"](
            spark, data_dir, last_good_day=FIRST, root=warehouse.root.path
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(LoadLog, "reopen", stop)
        roll_back_warehouse(warehouse, FIRST)
    with pytest.raises(LoadOrderError, match="rollback-2018-03-01 is unfinished"):
        catch_up(warehouse, stage_valid_data, FIRST, THIRD)
    for _ in range(2):
        assert roll_back_warehouse(warehouse, FIRST) == [SECOND]
    assert shop.read_warehouse_tables(warehouse) == first_load_tables
    assert to_multiset(warehouse.cdc_time.read()) == to_multiset(
        [(OPEN_END_DATE, FIRST)]
    )
    assert first_load_files <= list_data_files(warehouse.fact_sales_order.folder)
    with pytest.raises(LoadOrderError, match="no load has run for 2018-03-02"):
        DailyLoad(warehouse, stage_valid_data(THIRD), THIRD).run()

    for target in (clean_warehouse, warehouse):
        catch_up(target, stage_valid_data, FIRST, THIRD)
    assert shop.read_warehouse_tables(warehouse) == shop.read_warehouse_tables(
        clean_warehouse
    )
    assert warehouse.sales().filter("product_code = order_amount").count() == 8


def test_load_rejects_date_gap_and_empty_extract(spark, loaded):
    warehouse, later_day = loaded(), day("2018-03-05")
    files_before = list_data_files(warehouse.root)
    with pytest.raises(
        LoadOrderError, match="no load has run for 2018-03-02 to 2018-03-04"
    ):
        DailyLoad(warehouse, staged(spark, later_day, [10]), later_day).run()
    with pytest.raises(InvalidExtractError, match="an extract is empty"):
        DailyLoad(
            warehouse, staged(spark, SECOND, []), SECOND, refuse_empty_extracts=True
        ).run()
    assert list_data_files(warehouse.root) == files_before


def test_interrupted_replay_loads_lines_and_pairs_exactly_once(
    spark, loaded, monkeypatch
):
    warehouse = loaded()
    expected = shop.read_warehouse_tables(warehouse)
    files_before = list_data_files(warehouse.com_sales_order.folder)
    late_line = order_line(1, 1, 20, "2018-03-01", 3)
    new_order_line = order_line(7, 1, 10, "2018-03-02", 4)
    unmatched_line = order_line(1, 1, 99, "2018-03-01", 5)
    quarantined = [
        (*row, None) for row in (late_line, late_line, new_order_line, unmatched_line)
    ]
    order_quarantine(warehouse).start_from(
        create_df(spark, schemas.DROPPED_ORDER_LINES, quarantined)
    )
    original_move_to = Folder.move_to

    def move_one_file_and_stop(source, target):
        original_move_to(source, target)
        raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move_to", move_one_file_and_stop)
        for _ in range(2):
            with pytest.raises(Stop):
                replay_quarantine(warehouse)
    unmatched_outcome = (*unmatched_line, "unknown_product", None, None, None)
    outcomes = [
        *[(*late_line, "loaded", 1, 2, 1)] * 2,
        (*new_order_line, "loaded", 1, 1, 0),
        unmatched_outcome,
    ]
    assert to_multiset(replay_quarantine(warehouse)) == to_multiset(outcomes)
    assert to_multiset(replay_quarantine(warehouse)) == to_multiset([unmatched_outcome])

    expected["dim_order"] += to_multiset([(7, 7, 1, SECOND, OPEN_END_DATE)])
    expected["fact_sales_order"] += to_multiset(
        [(1, 1, 2, MARCH_DATE_KEY, 3, str(FIRST))] * 2
    )
    expected["fact_sales_order"] += to_multiset(
        [(7, 1, 1, MARCH_DATE_KEY + 1, 4, str(SECOND))]
    )
    expected["com_sales_order"] += to_multiset(
        [(MARCH_DATE_KEY, 1, 1, 1, 10, 2, 3, str(FIRST))] * 2
    )
    assert shop.read_warehouse_tables(warehouse) == expected
    assert files_before < list_data_files(warehouse.com_sales_order.folder)


def test_repair_rebuilds_only_partitions_with_incorrect_pairs(spark, folder):
    one, two = Decimal(1), Decimal(2)
    days = [
        "2018-03-01",
        "2018-03-02",
        "2018-03-03",
        "2018-03-04",
        "2018-03-05",
        "2018-03-06",
    ]
    valid, duplicated, swapped, missing, orphaned, unpaired = days
    sales = [
        (1, None, sk, 0, amount, date)
        for date in days[:4]
        for sk, amount in ((1, one), (2, None))
    ]
    pairs = [
        (0, None, 1, 1, one, 2, None, date)
        for date in (valid, duplicated, duplicated, orphaned)
    ]
    sales.append((1, None, None, 0, two, unpaired))
    pairs.append((0, None, 1, 1, None, 2, one, swapped))
    warehouse = Warehouse(folder)
    warehouse.adopt(
        fact_sales_order=create_df(spark, schemas.FACT_SALES_ORDER, sales),
        com_sales_order=create_df(spark, schemas.COM_SALES_ORDER, pairs),
    )
    valid_files = list_data_files(
        warehouse.com_sales_order.folder / f"order_date={valid}"
    )
    assert to_multiset(repair_pairs(warehouse)) == to_multiset(
        [
            (valid, 1, 0, 0, False, 1, 1),
            (duplicated, 2, 0, 1, True, 1, 1),
            (swapped, 1, 1, 1, True, 1, 1),
            (missing, 0, 1, 0, True, 1, 1),
            (orphaned, 1, 0, 1, True, 0, 0),
            (unpaired, 0, 0, 0, False, 0, 0),
        ]
    )
    assert repair_pairs(warehouse).filter("rebuilt").isEmpty()
    assert valid_files and valid_files <= list_data_files(folder)


def test_small_files_compact_to_target_count_and_streaming_resumes(spark, folder):
    def create_batch(rows_per_day: dict[str, int]):
        rows = [
            (1, None, 1, 0, Decimal(1), d)
            for d, n in rows_per_day.items()
            for _ in range(n)
        ]
        return create_df(spark, schemas.FACT_SALES_ORDER, rows)

    streaming_fact_table(folder).append(create_batch({"2018-03-01": 2}), "batch-0")
    previous_run_files = list_data_files(folder)
    table = streaming_fact_table(folder)
    table.append(create_batch({"2018-03-01": 1, "2018-03-02": 9}), "batch-1")
    for batch_id in (2, 3):
        table.append(create_batch({"2018-03-01": 1}), f"batch-{batch_id}")
    expected_report = [
        ("2018-03-01", 4, 3, True, 5, 1, 5),
        ("2018-03-02", 1, 1, False, 9, 1, 9),
    ]
    assert to_multiset(compact_partitions(table, rows_per_file=2)) == to_multiset(
        expected_report
    )
    assert len(
        list_data_files(folder) - previous_run_files
    ) == 4 and previous_run_files < list_data_files(folder)
    assert compact_partitions(table, rows_per_file=2).filter("rewritten").isEmpty()

    for batch_id in (3, 4):
        table.append(create_batch({"2018-03-01": 1}), f"batch-{batch_id}")
    assert table.read(["2018-03-01"]).count() == 6


def test_natural_key_load_preserves_legacy_rows(spark, folder):
    legacy_rows = [
        (10, 10, "Old", "Light", "2.0", JANUARY, OPEN_END_DATE),
        (10, 10, "Old", "Light", "2.0", JANUARY, OPEN_END_DATE),
        (10, 10, "Older", "Light", "x", JANUARY, FEBRUARY),
        (20, 20, "Lamp", "Light", None, JANUARY, OPEN_END_DATE),
    ]
    products_df = create_df(spark, schemas.LEGACY_DIM_PRODUCT, legacy_rows)
    Warehouse(folder, text_versions=True).adopt(dim_product=products_df)
    warehouse = Warehouse(folder)
    load = DailyLoad(warehouse, staged(spark, FIRST, [10, 20]), FIRST, KeyMode.NATURAL)
    load.run()
    load.redo()
    with pytest.raises(StarloadError, match="has natural keys"):
        replace(load, key_mode=KeyMode.SEQUENCE, load_day=SECOND).run()
    expired_rows = [(*legacy_rows[0][:-1], FIRST)] * 2
    new_row = (10, 10, "Lamp", "Light", "3", FIRST, OPEN_END_DATE)
    assert to_multiset(warehouse.dim_product.read()) == to_multiset(
        [*expired_rows, *legacy_rows[2:], new_row]
    )
    assert to_multiset(read_facts_with_versions(warehouse, FIRST)) == to_multiset(
        [
            (1, 1, 10, MARCH_DATE_KEY, 10, str(FIRST), 1, 3),
            (1, 1, 20, MARCH_DATE_KEY, 20, str(FIRST), 1, 0),
        ]
    )


def test_catalog_reflects_inserts_and_recreates_only_owned_tables(spark, folder):
    staging = Database.create(folder / "staging")
    star = Database.create(folder / "star")
    catalog = WarehouseCatalog(staging, star, buckets=2)
    spark.range(3).write.saveAsTable(f"{star.name}.theirs")
    catalog.recreate()
    rows = [(1, "", None), (2, "\\N", ' "tab\there" ')]
    for row in rows:
        catalog.insert({"product": create_df(spark, schemas.PRODUCT, [row])})
    assert to_multiset(spark.table(f"{staging.name}.product")) == to_multiset(rows)

    catalog.recreate()
    assert spark.table(f"{staging.name}.product").isEmpty()
    assert spark.table(f"{star.name}.theirs").count() == 3
    with pytest.raises(ForeignTableError):
        replace(
            catalog, staging=Database(staging.name, folder / "elsewhere")
        ).recreate()
