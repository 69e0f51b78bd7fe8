"""Explicit schemas for the input tables.

Schemas are never inferred: inference needs an extra pass over the data and can corrupt values, for
example by stripping the leading zero of a postal code. Dates are read as strings and parsed during the
load, so malformed dates can be counted and reported instead of being lost by the reader.
"""

from pyspark.sql.types import (
    BooleanType,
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

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


def columns(*parts: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by one nullable field per keyword argument."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


TRANSACTIONS = columns(
    transaction_id=TEXT,
    transaction_date=TEXT,
    transaction_time=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    store_id=TEXT,
    quantity=INT,
    unit_price=MONEY,
    gross_amount=MONEY,
    discount_percentage=INT,
    discount_amount=MONEY,
    net_amount=MONEY,
    tax_amount=MONEY,
    total_amount=MONEY,
    payment_method=TEXT,
)

# A transaction plus the ingestion metadata added by the loader: feed sequence number and arrival timestamp.
DELIVERIES = columns(columns(ingest_seq=LONG), TRANSACTIONS, received_at=TIMESTAMP)

CUSTOMERS = columns(
    customer_id=TEXT,
    customer_name=TEXT,
    email=TEXT,
    phone=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    zip_code=TEXT,
    registration_date=TEXT,
    customer_segment=TEXT,
)

PRODUCTS = columns(
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    unit_price=MONEY,
    cost_price=MONEY,
    stock_quantity=INT,
    supplier=TEXT,
)

STORES = columns(
    store_id=TEXT,
    store_name=TEXT,
    region=TEXT,
    city=TEXT,
    state=TEXT,
    store_size_sqft=INT,
    opening_date=TEXT,
    manager=TEXT,
)

# One unparsed record of an input CSV file. The header is expected on line 1.
CSV_RECORDS = columns(
    record_id=LONG, feed=TEXT, file_name=TEXT, line_no=INT, record_text=TEXT
)

# An order line that has not been priced yet.
UNPRICED_LINES = columns(
    line_id=LONG, product_id=TEXT, quantity=INT, discount_percentage=INT
)

# A CDC event that inserts, updates or deletes a customer. Events may be duplicated or out of order.
CUSTOMER_UPDATES = columns(
    columns(update_id=LONG, changed_at=TIMESTAMP, is_deleted=BOOLEAN), CUSTOMERS
)

# A price history entry, effective until the product's next `valid_from`.
PRODUCT_PRICES = columns(
    price_id=LONG, product_id=TEXT, valid_from=DATE, unit_price=MONEY, cost_price=MONEY
)

INPUT_TABLES = {
    "raw_transactions": DELIVERIES,
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "raw_stores": STORES,
    "csv_records": CSV_RECORDS,
    "unpriced_lines": UNPRICED_LINES,
    "customer_updates": CUSTOMER_UPDATES,
    "product_prices": PRODUCT_PRICES,
}
