"""Tests for keeping clustered catalog tables in sync with a warehouse."""

import pytest

from starload.cli import main
from starload.errors import ForeignTableError
from starload.maintenance.rollback import roll_back_warehouse
from starload.plans.catalog_tables import (
    clustered_database,
    order_totals,
    publish_clustered,
)
from starload.plans.daily import DailyLoad
from starload.plans.warehouse import Warehouse
from starload.sources.catalog import Database
from starload.sources.folders import Folder
from tests import shop
from tests.shop import JANUARY, MARCH
from tests.support import Stop, to_multiset, get_query_plan, stop


def load(warehouse: Warehouse, load_day) -> None:
    DailyLoad(
        warehouse,
        shop.create_staged_data(warehouse.spark, load_day),
        load_day,
        allow_gap=True,
    ).run()


def read_published_tables(database: Database) -> dict:
    def read_table(name: str):
        return database.folder.spark.table(f"{database.name}.{name}").drop("load_batch")

    return {name: to_multiset(read_table(name)) for name in shop.EXPECTED_TABLES}


def test_publish_incrementally_syncs_loads_and_rollbacks(folder, monkeypatch, capsys):
    warehouse = Warehouse(folder)
    database = clustered_database(warehouse, "clustered_shop")
    load(warehouse, JANUARY)
    publish_clustered(warehouse, database, buckets=3)
    january_snapshot = read_published_tables(database)
    load(warehouse, MARCH)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "move_to", stop)
        publish_clustered(warehouse, database, buckets=3)
    assert read_published_tables(database) == january_snapshot

    copied_partitions = publish_clustered(warehouse, database, buckets=3)
    assert (
        copied_partitions["fact_sales_order"] == [str(MARCH)]
        and len(copied_partitions["dim_order"]) == 1
    )
    assert publish_clustered(warehouse, database, buckets=3) == {}
    assert read_published_tables(database) == shop.read_warehouse_tables(warehouse)
    totals_df = order_totals(database, MARCH)
    assert "Exchange" not in get_query_plan(totals_df, capsys)
    assert to_multiset(totals_df) == to_multiset([(101, 2, 3000), (102, 1, 3000)])

    roll_back_warehouse(warehouse, JANUARY)
    main(["publish", folder.path, database.name, "--buckets", "2"])
    assert read_published_tables(database) == shop.read_warehouse_tables(warehouse)
    assert order_totals(database, MARCH).isEmpty()


def test_publish_does_not_overwrite_foreign_table(spark, folder):
    warehouse = Warehouse(folder)
    database = clustered_database(warehouse)
    spark.range(3).write.saveAsTable(
        f"{database.name}.dim_order", path=(folder / "theirs").path
    )
    for _ in range(2):
        with pytest.raises(ForeignTableError):
            publish_clustered(warehouse, database, buckets=2)
    assert spark.table(f"{database.name}.dim_order").count() == 3
