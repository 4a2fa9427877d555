"""Explicit schemas for the source, clean and warehouse tables. Readers never use schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
MONEY = DoubleType()
NUMBER = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


# Typed schemas for the five source tables. The first column of each is its primary key.
CLEAN_SCHEMAS = {
    "customers": build_schema(
        customer_id=LONG,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        country=TEXT,
        city=TEXT,
        signup_date=DATE,
    ),
    "products": build_schema(
        product_id=LONG,
        product_name=TEXT,
        category=TEXT,
        price=MONEY,
        stock_quantity=INT,
    ),
    "orders": build_schema(
        order_id=LONG,
        customer_id=LONG,
        order_date=TIME,
        status=TEXT,
        shipping_country=TEXT,
    ),
    "order_items": build_schema(
        order_item_id=LONG,
        order_id=LONG,
        product_id=LONG,
        quantity=INT,
        unit_price=MONEY,
    ),
    "payments": build_schema(
        payment_id=LONG,
        order_id=LONG,
        payment_method=TEXT,
        payment_status=TEXT,
        payment_date=TIME,
        amount=MONEY,
    ),
}

# The raw zone stores dates and timestamps as unparsed strings.
RAW_SCHEMAS = {
    table: build_schema(
        **{
            name: TEXT if dtype in (DATE, TIME) else dtype
            for name, dtype in get_column_types(schema).items()
        }
    )
    for table, schema in CLEAN_SCHEMAS.items()
}

SOURCE_TABLES = tuple(CLEAN_SCHEMAS)
SALES_TABLES = ("customers", "products", "orders", "order_items")
KEYS = {table: schema.names[0] for table, schema in CLEAN_SCHEMAS.items()}

# (child table, parent table); the foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    ("orders", "customers"),
    ("order_items", "orders"),
    ("order_items", "products"),
    ("payments", "orders"),
)

ORDER_UPDATES_SCHEMA = build_schema(
    update_id=LONG, **get_column_types(RAW_SCHEMAS["orders"]), extracted_at=TIME
)
CUSTOMER_VERSIONS_SCHEMA = build_schema(
    version_id=LONG, **get_column_types(RAW_SCHEMAS["customers"]), extracted_at=TIME
)
LANDED_LINES_SCHEMA = build_schema(
    line_id=LONG, table_name=TEXT, file_name=TEXT, landed_at=TIME, line_text=TEXT
)


@dataclass(frozen=True)
class WarehouseTable:
    """Schema, partitioning, clustering and measure columns of a published table."""

    schema: StructType
    partition_by: str | None = None
    cluster_by: str | None = None
    revenue: str = "total_sales"
    quantity: str = "total_quantity"


_PERIOD_MEASURES = {"total_orders": LONG, "total_quantity": LONG, "total_sales": MONEY}

WAREHOUSE_TABLES = {
    "fact_sales": WarehouseTable(
        build_schema(
            order_id=LONG,
            customer_id=LONG,
            product_id=LONG,
            order_date=TIME,
            quantity=INT,
            unit_price=MONEY,
            total_amount=MONEY,
            category=TEXT,
            status=TEXT,
            country=TEXT,
        ),
        partition_by="country",
        cluster_by="order_id",
        revenue="total_amount",
        quantity="quantity",
    ),
    "daily_sales": WarehouseTable(
        build_schema(
            year=INT, month=INT, day=INT, **_PERIOD_MEASURES, average_order_value=MONEY
        )
    ),
    "monthly_sales": WarehouseTable(
        build_schema(year=INT, month=INT, **_PERIOD_MEASURES)
    ),
    "yearly_sales": WarehouseTable(build_schema(year=INT, **_PERIOD_MEASURES)),
    "customer_sales": WarehouseTable(
        build_schema(
            customer_id=LONG,
            customer_name=TEXT,
            country=TEXT,
            total_orders=LONG,
            total_quantity=LONG,
            total_spending=MONEY,
        ),
        revenue="total_spending",
    ),
    "product_sales": WarehouseTable(
        build_schema(
            product_id=LONG,
            product_name=TEXT,
            category=TEXT,
            total_quantity=LONG,
            total_sales=MONEY,
        )
    ),
    "sales_by_country": WarehouseTable(
        build_schema(country=TEXT, total_sales=MONEY, total_quantity=LONG)
    ),
    "sales_by_category": WarehouseTable(
        build_schema(category=TEXT, total_sales=MONEY, total_quantity=LONG)
    ),
}

FACT_SCHEMA = WAREHOUSE_TABLES["fact_sales"].schema
MARTS = tuple(name for name in WAREHOUSE_TABLES if name != "fact_sales")

VALIDATION_REPORT_SCHEMA = build_schema(
    layer=TEXT, check_name=TEXT, observed=NUMBER, expected=NUMBER, status=TEXT
)
DUPLICATE_PAIRS_SCHEMA = build_schema(order_id=LONG, product_id=LONG, dup_count=LONG)
CLEANING_AUDIT_SCHEMA = build_schema(
    table_name=TEXT, raw_rows=LONG, clean_rows=LONG, dropped_rows=LONG
)
LOAD_AUDIT_SCHEMA = build_schema(
    table_name=TEXT, measure=TEXT, order_id=LONG, product_id=LONG, observed=LONG
)
