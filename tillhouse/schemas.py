"""The declared columns of every table, from the delivered files to the star schema."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


# Schemas of the five files in a delivery, with fields in file order. The first field is the record ID.
RAW_SCHEMAS = {
    "customers": columns(
        customer_id=TEXT, name=TEXT, email=TEXT, address=TEXT, created_at=DATE
    ),
    "products": columns(
        product_id=TEXT, name=TEXT, category=TEXT, price=DOUBLE, stock=INT
    ),
    "orders": columns(order_id=TEXT, customer_id=TEXT, order_date=TIME, status=TEXT),
    "order_items": columns(
        order_id=TEXT,
        product_id=TEXT,
        quantity=INT,
        unit_price=DOUBLE,
        total_price=DOUBLE,
    ),
    "inventory_updates": columns(
        update_id=TEXT, product_id=TEXT, timestamp=TIME, change=INT
    ),
}

# Lineage columns: the row's position in its source file, and the date of the file's directory as yyyy-MM-dd.
LINEAGE_SCHEMA = columns(line_no=BIGINT, ingest_date=TEXT)

BRONZE_SCHEMAS = {
    name: columns(*schema, *LINEAGE_SCHEMA) for name, schema in RAW_SCHEMAS.items()
}

SILVER_SCHEMAS = {
    "customers_cleaned": columns(*RAW_SCHEMAS["customers"], ingest_date=TEXT),
    "products_cleaned": columns(*RAW_SCHEMAS["products"], ingest_date=TEXT),
    "orders_cleaned": columns(
        order_id=TEXT, customer_id=TEXT, order_date=DATE, status=TEXT, ingest_date=TEXT
    ),
    "order_items_cleaned": columns(*RAW_SCHEMAS["order_items"], ingest_date=TEXT),
    "inventory_cleaned": columns(*RAW_SCHEMAS["inventory_updates"], ingest_date=TEXT),
}

SALE_SCHEMA = columns(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    order_date=DATE,
    quantity=INT,
    unit_price=DOUBLE,
    total_price=DOUBLE,
    status=TEXT,
)
PRODUCT_SCHEMA = columns(product_id=TEXT, name=TEXT, category=TEXT, price=DOUBLE)

# In gold, ingest_date is the date of the run that built the snapshot.
GOLD_SCHEMAS = {
    "fact_sales": columns(*SALE_SCHEMA, ingest_date=TEXT),
    "dim_customers": columns(*RAW_SCHEMAS["customers"], ingest_date=TEXT),
    "dim_products": columns(*PRODUCT_SCHEMA, ingest_date=TEXT),
    "current_inventory": columns(
        product_id=TEXT, stock_quantity=BIGINT, last_updated=TIME, ingest_date=TEXT
    ),
}

TABLE_SCHEMAS = BRONZE_SCHEMAS | SILVER_SCHEMAS | GOLD_SCHEMAS


def id_column(table: str) -> str:
    """Return the name of a raw table's record ID column."""
    return RAW_SCHEMAS[table].names[0]
