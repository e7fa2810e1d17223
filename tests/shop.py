"""A small synthetic shop dataset with three load dates and hand-computed expected results."""

from decimal import Decimal

from starload import schemas
from starload.functions.dates import OPEN_END_DATE
from starload.plans.daily import StagedData
from starload.plans.warehouse import Warehouse
from tests.support import parse_timestamp, to_multiset, day, create_df

JANUARY = day("2018-01-01")
MARCH = day("2018-03-01")
JUNE = day("2018-06-01")
MARCH_DATE_KEY = 2982


def _customer(customer_number, name, street, zip_code=11111):
    return customer_number, name, street, zip_code, "Eastfield", "EF"


def order_line(
    order_number, customer_number, product_code, ordered_at, amount, entered=None
):
    return (
        order_number,
        customer_number,
        product_code,
        parse_timestamp(ordered_at),
        parse_timestamp(entered or ordered_at),
        Decimal(amount),
    )


_UNCHANGED_CUSTOMERS = [
    _customer(2, "Birch & Sons", "2 Birch Way"),
    _customer(3, "Cedar Group", "30 New Rd."),
    _customer(5, "Elder", "5 Elder Way", zip_code=99999),
    _customer(6, "Fir", "6 Fir Way"),
    _customer(7, "Gorse", "7 Gorse Way"),
]
# March: customer 1 changes address, 2 name, 3 both and 5 zip code; 4 is deleted and 7 is added.
# June: customer 1 changes address again and 4 is re-added.
CUSTOMERS = {
    JANUARY: [
        _customer(1, "Alder", "1 Alder Way"),
        _customer(2, "Birch", "2 Birch Way"),
        _customer(3, "Cedar", "3 Cedar Way"),
        _customer(4, "Damson", "4 Damson Way"),
        _customer(5, "Elder", "5 Elder Way"),
        _customer(6, "Fir", "6 Fir Way"),
    ],
    MARCH: [_customer(1, "Alder", "10 New Rd."), *_UNCHANGED_CUSTOMERS],
    JUNE: [
        _customer(1, "Alder", "11 Far Rd."),
        _customer(4, "Damson", "4 Damson Way"),
        *_UNCHANGED_CUSTOMERS,
    ],
}
# March: product 2 changes category and 3 is deleted.
PRODUCTS = {
    JANUARY: [
        (1, "Kettle", "Kitchen"),
        (2, "Whisk", "Kitchen"),
        (3, "Lamp", "Lighting"),
    ],
    MARCH: [(1, "Kettle", "Kitchen"), (2, "Whisk", "Clearance")],
    JUNE: [(1, "Kettle", "Kitchen"), (2, "Whisk", "Clearance")],
}
ORDERS = [
    order_line(101, 1, 1, "2018-03-01 00:00", 1000),
    order_line(101, 1, 2, "2018-03-01 00:00", 2000),
    order_line(102, 7, 1, "2018-03-01 23:59:59", 3000, entered="2018-03-02 00:10"),
    order_line(103, 4, 1, "2018-03-01 12:00", 4000),
    order_line(104, 6, 3, "2018-03-01 12:00", 5000),
    order_line(105, 6, 1, "2018-03-01 12:00", 6000, entered="2018-02-28 12:00"),
    order_line(106, 1, 2, "2018-02-28 23:59:59", 7000, entered="2018-03-01 08:00"),
]

EXPECTED_TABLES = {
    "dim_customer": to_multiset(
        [
            (1, *_customer(1, "Alder", "1 Alder Way"), 1, JANUARY, MARCH),
            (
                2,
                *_customer(2, "Birch & Sons", "2 Birch Way"),
                1,
                JANUARY,
                OPEN_END_DATE,
            ),
            (3, *_customer(3, "Cedar Group", "3 Cedar Way"), 1, JANUARY, MARCH),
            (4, *_customer(4, "Damson", "4 Damson Way"), 1, JANUARY, MARCH),
            (5, *_customer(5, "Elder", "5 Elder Way"), 1, JANUARY, OPEN_END_DATE),
            (6, *_customer(6, "Fir", "6 Fir Way"), 1, JANUARY, OPEN_END_DATE),
            (7, *_customer(1, "Alder", "10 New Rd."), 2, MARCH, JUNE),
            (8, *_customer(3, "Cedar Group", "30 New Rd."), 2, MARCH, OPEN_END_DATE),
            (9, *_customer(7, "Gorse", "7 Gorse Way"), 1, MARCH, OPEN_END_DATE),
            (10, *_customer(1, "Alder", "11 Far Rd."), 3, JUNE, OPEN_END_DATE),
            (11, *_customer(4, "Damson", "4 Damson Way"), 2, JUNE, OPEN_END_DATE),
        ]
    ),
    "dim_product": to_multiset(
        [
            (1, 1, "Kettle", "Kitchen", 1, JANUARY, OPEN_END_DATE),
            (2, 2, "Whisk", "Kitchen", 1, JANUARY, MARCH),
            (3, 3, "Lamp", "Lighting", 1, JANUARY, MARCH),
            (4, 2, "Whisk", "Clearance", 2, MARCH, OPEN_END_DATE),
        ]
    ),
    "dim_order": to_multiset(
        [
            (order_number, order_number, 1, MARCH, OPEN_END_DATE)
            for order_number in (101, 102, 103, 104)
        ]
        + [(106, 106, 1, day("2018-02-28"), OPEN_END_DATE)]
    ),
    "fact_sales_order": to_multiset(
        [
            (101, 7, 1, MARCH_DATE_KEY, 1000, "2018-03-01"),
            (101, 7, 4, MARCH_DATE_KEY, 2000, "2018-03-01"),
            (102, 9, 1, MARCH_DATE_KEY, 3000, "2018-03-01"),
        ]
    ),
    "com_sales_order": to_multiset(
        [(MARCH_DATE_KEY, 7, 101, 1, 1000, 4, 2000, "2018-03-01")]
    ),
}


def create_staged_data(spark, load_date, extra_orders=()) -> StagedData:
    return StagedData(
        create_df(spark, schemas.CUSTOMER, CUSTOMERS[load_date]),
        create_df(spark, schemas.PRODUCT, PRODUCTS[load_date]),
        create_df(
            spark,
            schemas.SALES_ORDER,
            [*ORDERS, *extra_orders] if load_date >= MARCH else [],
        ),
    )


def read_warehouse_tables(warehouse: Warehouse) -> dict:
    return {
        name: to_multiset(getattr(warehouse, name).read()) for name in EXPECTED_TABLES
    }
