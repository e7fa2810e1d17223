"""End-to-end CLI tests. The source database is Derby, embedded in the Spark JVM."""

import json
import uuid

import pytest

from starload import schemas
from starload.cli import main
from starload.jobs import JOBS
from starload.plans.warehouse import Warehouse
from starload.reports.star_queries import city_sales
from starload.sources.catalog import Database
from starload.sources.relational import JdbcSource
from tests import shop
from tests.shop import JANUARY, JUNE, MARCH
from tests.support import parse_timestamp, to_multiset, create_df, get_query_plan


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true"


def write_table(df, url, table_name, mode="overwrite"):
    """Write a JDBC table with uppercase column names, as Derby stores unquoted identifiers."""
    df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(
        url, table_name, mode=mode
    )


def populate_database(spark, url, load_date):
    staged = shop.create_staged_data(spark, load_date)
    tables = (staged.customers, staged.products, staged.orders)
    for name, df in zip(("customer", "product", "sales_order"), tables):
        write_table(df, url, name)


def write_files(landing_dir, load_date):
    def to_delimited_text(rows, delimiter):
        return "".join(delimiter.join(map(str, row)) + "\n" for row in rows)

    contents = {
        "customer": to_delimited_text(shop.CUSTOMERS[load_date], "\t"),
        "product": to_delimited_text(shop.PRODUCTS[load_date], "\x01"),
        "sales_order": to_delimited_text(shop.ORDERS, "\t")
        + "a broken line, made up for the test\n",
    }
    for name, text in contents.items():
        (landing_dir / name).mkdir(parents=True)
        (landing_dir / name / "part-0").write_text(text, encoding="utf-8")


def test_jdbc_query_is_range_partitioned_with_predicate_pushdown(spark, url, capsys):
    boundary_row = shop.order_line(107, 1, 1, "2018-03-01 00:00:00.000001", 1)
    write_table(
        create_df(spark, schemas.SALES_ORDER, [*shop.ORDERS, boundary_row]),
        url,
        "sales_order",
    )
    source = JdbcSource(spark, url, "(SELECT * FROM sales_order) orders")
    later_rows = [row for row in shop.ORDERS if row[0] not in (101, 105)]
    orders_df, watermark = source.read_after(
        "entry_date", parse_timestamp("2018-03-01"), "order_number", 3
    )
    assert (
        orders_df.columns == schemas.SALES_ORDER.names
        and watermark == parse_timestamp("2018-03-02 00:10")
    )
    assert to_multiset(orders_df) == to_multiset([*later_rows, boundary_row])
    assert to_multiset(
        source.read_after("entry_date", boundary_row[4], "order_number", 3).rows
    ) == to_multiset(later_rows)
    plan = get_query_plan(orders_df, capsys)
    assert "numPartitions=3" in plan and "WHERE entry_date >" in plan


def test_rows_inserted_between_partition_reads_are_not_lost(spark, url):
    write_table(create_df(spark, schemas.SALES_ORDER, shop.ORDERS), url, "sales_order")
    source = JdbcSource(spark, url, "sales_order")
    orders_df, watermark = source.read_after(
        "entry_date", parse_timestamp("1900-01-01"), "order_number", [103]
    )
    imported_rows = orders_df.filter("spark_partition_id() = 0").collect()
    new_rows = [
        shop.order_line(101, 1, 1, "2018-03-03", 1),
        shop.order_line(200, 1, 1, "2018-03-04", 1),
    ]
    write_table(
        create_df(spark, schemas.SALES_ORDER, new_rows), url, "sales_order", "append"
    )
    imported_rows += orders_df.filter("spark_partition_id() = 1").collect()
    imported_rows += source.read_after(
        "entry_date", watermark, "order_number", None
    ).rows.collect()
    assert to_multiset(imported_rows) == to_multiset(shop.ORDERS + new_rows)


def test_import_stages_all_rows_when_split_column_has_nulls(
    spark, url, folder, tmp_path
):
    populate_database(spark, url, MARCH)
    config_path = tmp_path / "source.json"
    config_path.write_text(json.dumps({"url": url}))
    query = "SELECT order_number, NULLIF(customer_number, 1) AS buyer FROM sales_order"
    source_args = ["--jdbc", str(config_path), "--query", query]
    main(
        [
            "import",
            folder.path,
            "buyers",
            *source_args,
            "--split-by",
            "buyer",
            "--ranges",
            "9",
        ]
    )
    staged_lines = [
        line for (line,) in spark.read.text(f"{folder.path}/staging/buyers").collect()
    ]
    expected_lines = [
        "101\t\\N",
        "101\t\\N",
        "102\t7",
        "103\t4",
        "104\t6",
        "105\t6",
        "106\t\\N",
    ]
    assert sorted(staged_lines) == expected_lines


def test_missed_loads_are_reported_and_support_catch_up_and_rollback(
    spark, folder, tmp_path
):
    write_files(tmp_path / "landing", MARCH)
    load_args = [
        "load",
        folder.path,
        "--files",
        str(tmp_path / "landing"),
        "--run-date",
    ]
    main([*load_args, "2018-03-01"])
    with pytest.raises(SystemExit, match="no load has run for 2018-03-01"):
        main([*load_args, "2018-03-03"])
    main([*load_args, "2018-03-03", "--catch-up"])
    fact_table = Warehouse(folder).fact_sales_order
    assert to_multiset(fact_table.read().select("order_date")) == {
        ("2018-02-28",): 1,
        ("2018-03-01",): 3,
    }
    main(["rollback", folder.path, "2018-02-28"])
    assert to_multiset(fact_table.read().select("order_date")) == {("2018-02-28",): 1}


def test_daily_loads_from_jdbc(spark, url, folder, tmp_path):
    config_path = tmp_path / "source.json"
    config_path.write_text(json.dumps({"url": url}))
    for load_date in (JANUARY, MARCH, JUNE):
        populate_database(spark, url, load_date)
        run_date = f"{load_date.year}-{load_date.month}-2"
        main(
            [
                "load",
                folder.path,
                "--jdbc",
                str(config_path),
                "--run-date",
                run_date,
                "--allow-gap",
            ]
        )
    assert shop.read_warehouse_tables(Warehouse(folder)) == shop.EXPECTED_TABLES
    main(["audit", folder.path])

    late_row = shop.order_line(101, 1, 2, "2018-03-01", 5, entered="2018-06-01 12:00")
    write_table(
        create_df(spark, schemas.SALES_ORDER, [late_row]), url, "sales_order", "append"
    )
    main(
        [
            "load",
            folder.path,
            "--jdbc",
            str(config_path),
            "--run-date",
            "2018-6-2",
            "--late",
        ]
    )
    pairs_df = Warehouse(folder).com_sales_order.read().select("amount1", "amount2")
    assert to_multiset(pairs_df) == to_multiset([(1000, 2000), (1000, 5)])

    dim_product = Warehouse(folder).dim_product
    dim_product.publish(dim_product.read().filter("product_sk <> 1"), "damaged")
    with pytest.raises(SystemExit, match="damage in fact_sales_order"):
        main(["audit", folder.path])


def test_initial_and_daily_loads_from_files(spark, folder, tmp_path):
    write_files(tmp_path / "first", MARCH)
    load_args = [
        "load",
        folder.path,
        "--files",
        str(tmp_path / "first"),
        "--database",
        "from_files",
    ]
    main([*load_args, "--initial"])
    with pytest.raises(
        SystemExit, match="no load has run for 2018-03-01 to 2018-03-03"
    ):
        main([*load_args, "--run-date", "2018-03-05"])
    main([*load_args, "--run-date", "2018-03-02"])
    assert to_multiset(city_sales(Database("from_files", folder))) == to_multiset(
        [
            (2018, 1, 2, "February", "EF", "Eastfield", 1, 7000),
            (2018, 1, 3, "March", "EF", "Eastfield", 3, 6000),
        ]
    )
    with pytest.raises(SystemExit, match="cannot load 2018-01-01"):
        main([*load_args, "--run-date", "2018-01-02"])


def test_load_fails_on_missing_or_empty_extracts(spark, folder, tmp_path):
    load_args = ["load", folder.path, "--files", str(tmp_path / "landing")]
    with pytest.raises(SystemExit, match="Path does not exist"):
        main(load_args)
    write_files(tmp_path / "landing", MARCH)
    (tmp_path / "landing" / "customer" / "part-0").write_text("")
    with pytest.raises(SystemExit, match="an extract is empty"):
        main(load_args)
    assert Warehouse(folder).dim_product.labels() == []


@pytest.mark.parametrize("command", ["audit", "compact"])
def test_rejects_directory_without_warehouse(spark, folder, command):
    with pytest.raises(SystemExit, match="holds no loaded warehouse"):
        main([command, folder.path])


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_job_runs_with_parameters_and_writes_output(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "bought_together_partners",
            small_data,
            "top=2",
            "--output",
            output_path,
        ]
    )
    assert to_multiset(
        spark.read.parquet(output_path).select("partner_rank").distinct()
    ) == to_multiset([(1,), (2,)])


@pytest.mark.parametrize("parameter", ["colour=red", "top=many", "top"])
def test_invalid_parameter_exits_with_error_message(parameter):
    with pytest.raises(SystemExit, match=f"cannot use '{parameter}'"):
        main(["run", "bought_together_partners", "anywhere", parameter])
