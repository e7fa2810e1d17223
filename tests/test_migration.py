"""A legacy warehouse, made up for the test, with each kind of damage that its loads could do."""

from decimal import Decimal

from starload import schemas
from starload.functions.dates import OPEN_END_DATE
from starload.maintenance.migration import (
    LegacyWarehouse,
    migrate,
    unresolved_facts_table,
)
from starload.plans.warehouse import Warehouse
from tests import shop
from tests.shop import JANUARY, JUNE, MARCH, order_line
from tests.support import to_multiset, day, create_df


def make_customer_attributes(street):
    return "Alder", street, None, "Eastfield", "EF"


def test_migration_rekeys_versions_and_removes_only_rerun_duplicates(any_spark, folder):
    customers = [
        # Expiring by the shared key also overwrote the first expiry; a rerun duplicated the last row.
        (9, 9, *make_customer_attributes("First St."), "1", JANUARY, JUNE),
        (9, 9, *make_customer_attributes("Second St."), "2.0", MARCH, JUNE),
        (9, 9, *make_customer_attributes("Third St."), "2.0", JUNE, OPEN_END_DATE),
        (9, 9, *make_customer_attributes("Third St."), "3.0", JUNE, OPEN_END_DATE),
        (9, 9, *make_customer_attributes("Third St."), "3.0", JUNE, OPEN_END_DATE),
    ]
    products = [
        (code, code, "Lamp", None, "1", JANUARY, OPEN_END_DATE) for code in (5, 6, 6)
    ]
    lines = [
        *[order_line(1, 9, 5, "2018-02-01", 10)] * 2,
        order_line(1, 9, 6, "2018-02-01", 20),
        order_line(2, 9, 5, "2018-03-01", 30),
        order_line(5, 9, 5, "2018-03-01", 99),
    ]
    facts = [
        *[(1, 9, 5, 0, Decimal(10), "2018-02-01")] * 4,
        *[(1, 9, 6, 0, Decimal(20), "2018-02-01")] * 2,
        (2, 9, 5, 0, Decimal(30), "2018-03-01"),
        *[(3, 9, 5, 0, None, "2018-06-01")] * 2,
        (4, 8, 5, 0, Decimal(40), "2018-06-01"),
    ]
    orders = [(1, 1, "1", day("2018-02-01"), OPEN_END_DATE)] * 2
    legacy = LegacyWarehouse(
        create_df(any_spark, schemas.LEGACY_DIM_CUSTOMER, customers),
        create_df(any_spark, schemas.LEGACY_DIM_PRODUCT, products),
        create_df(
            any_spark,
            schemas.with_column_types(schemas.DIM_ORDER, version=schemas.TEXT),
            orders,
        ),
        create_df(any_spark, schemas.FACT_SALES_ORDER, facts),
        create_df(any_spark, schemas.SALES_ORDER, lines),
    )
    warehouse = Warehouse(type(folder)(any_spark, folder.path))
    migrate(legacy, warehouse)

    assert shop.read_warehouse_tables(warehouse) == {
        "dim_customer": to_multiset(
            [
                (1, 9, *make_customer_attributes("First St."), 1, JANUARY, MARCH),
                (2, 9, *make_customer_attributes("Second St."), 2, MARCH, JUNE),
                (3, 9, *make_customer_attributes("Third St."), 3, JUNE, OPEN_END_DATE),
            ]
        ),
        "dim_product": to_multiset(
            (key, key + 4, "Lamp", None, 1, JANUARY, OPEN_END_DATE) for key in (1, 2)
        ),
        "dim_order": to_multiset(
            (order_number, order_number, 1, effective_date, OPEN_END_DATE)
            for order_number, effective_date in enumerate(
                [day("2018-02-01"), MARCH, JUNE, JUNE], start=1
            )
        ),
        "fact_sales_order": to_multiset(
            [
                *[(1, 1, 1, 2954, 10, "2018-02-01")] * 2,
                (1, 1, 2, 2954, 20, "2018-02-01"),
                (2, 2, 1, 2982, 30, "2018-03-01"),
                (3, 3, 1, 3074, None, "2018-06-01"),
            ]
        ),
        "com_sales_order": to_multiset([(2954, 1, 1, 1, 10, 2, 20, "2018-02-01")] * 2),
    }
    assert to_multiset(unresolved_facts_table(warehouse).read()) == to_multiset(
        [(4, 8, 5, JUNE, 40)]
    )
