"""The sales star schema: table schemas and SCD settings for the customer and product dimensions."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starload.operators.dimension import Dimension

BIGINT = LongType()
INT = IntegerType()
TINYINT = ByteType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def columns(*parts: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by a nullable column per keyword."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType([field for part in parts for field in part] + extra_fields)


def with_column_types(schema: StructType, **overrides: DataType) -> StructType:
    """Return a copy of ``schema`` with the types of the given columns overridden."""
    return columns(
        **{field.name: overrides.get(field.name, field.dataType) for field in schema}
    )


CUSTOMER = columns(
    customer_number=BIGINT,
    customer_name=TEXT,
    customer_street_address=TEXT,
    customer_zip_code=INT,
    customer_city=TEXT,
    customer_state=TEXT,
)
PRODUCT = columns(product_code=BIGINT, product_name=TEXT, product_category=TEXT)
SALES_ORDER = columns(
    order_number=BIGINT,
    customer_number=BIGINT,
    product_code=BIGINT,
    order_date=TIMESTAMP_NTZ,
    entry_date=TIMESTAMP_NTZ,
    order_amount=AMOUNT,
)
CUSTOMER_SNAPSHOT = columns(CUSTOMER, snapshot_date=DATE)
PRODUCT_SNAPSHOT = columns(PRODUCT, snapshot_date=DATE)
TEXT_LINES = columns(line_id=BIGINT, file_name=TEXT, line_text=TEXT)
REJECTED_TEXT_LINES = columns(TEXT_LINES, status=TEXT)
DROPPED_ORDER_LINES = columns(SALES_ORDER, reason=TEXT)
CDC_TIME = columns(last_load=DATE, current_load=DATE)

VALIDITY = columns(version=INT, effective_date=DATE, expiry_date=DATE)
DIM_CUSTOMER = columns(columns(customer_sk=BIGINT), CUSTOMER, VALIDITY)
DIM_PRODUCT = columns(columns(product_sk=BIGINT), PRODUCT, VALIDITY)
DIM_ORDER = columns(columns(order_sk=BIGINT, order_number=BIGINT), VALIDITY)
DIM_DATE = columns(
    date_sk=INT, date=DATE, month=TINYINT, month_name=TEXT, quarter=TINYINT, year=INT
)
FACT_SALES_ORDER = columns(
    order_sk=BIGINT,
    customer_sk=BIGINT,
    product_sk=BIGINT,
    order_date_sk=INT,
    order_amount=AMOUNT,
    order_date=TEXT,
)
COM_SALES_ORDER = columns(
    date_sk=INT,
    customer_sk=BIGINT,
    order_sk=BIGINT,
    product_sk1=BIGINT,
    amount1=AMOUNT,
    product_sk2=BIGINT,
    amount2=AMOUNT,
    order_date=TEXT,
)
LEGACY_DIM_CUSTOMER = with_column_types(DIM_CUSTOMER, version=TEXT)
LEGACY_DIM_PRODUCT = with_column_types(DIM_PRODUCT, version=TEXT)

CUSTOMERS = Dimension(
    name="customer",
    key="customer_number",
    versioned=("customer_street_address",),
    overwritten=("customer_name",),
)
PRODUCTS = Dimension(
    name="product", key="product_code", versioned=("product_name", "product_category")
)
