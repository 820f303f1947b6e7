"""Declared schemas and key columns for all source feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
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

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


HIT_KEY = ("hitid_high", "hitid_low")
VISITOR_KEY = ("visid_high", "visid_low")
VISIT_KEY = (*VISITOR_KEY, "visit_start_time_gmt")
USER_VERSION_KEY = ("user_id", "updated_at")
PRODUCT_VERSION_KEY = ("product_id", "utc_date")

_HIT_COLUMNS = dict(
    hitid_high=BIGINT,
    hitid_low=BIGINT,
    visid_high=BIGINT,
    visid_low=BIGINT,
    hit_time_gmt=BIGINT,
    cust_hit_time_gmt=BIGINT,
    visit_start_time_gmt=BIGINT,
    first_hit_time_gmt=BIGINT,
    campaign=STRING,
    currency=STRING,
    os=STRING,
    pagename=STRING,
    event_name=STRING,
    product_id=STRING,
    order_id=STRING,
    email=STRING,
    page_url=STRING,
)

# The clickstream feed has two schema versions. The bronze schema is a superset of both, so old
# partitions can be read as is and never need to be rewritten.
CLICKSTREAM_V1 = schema(**_HIT_COLUMNS, visit_num=INT, referrer=STRING, utc_date=DATE)
CLICKSTREAM_V2 = schema(
    **_HIT_COLUMNS, visit_num=BIGINT, consent=BOOLEAN, utc_date=DATE
)
CLICKSTREAM = schema(
    **_HIT_COLUMNS, visit_num=BIGINT, referrer=STRING, consent=BOOLEAN, utc_date=DATE
)

_ORDER_COLUMNS = dict(
    order_id=STRING,
    email=STRING,
    transaction_type=STRING,
    items=ArrayType(STRING),
    total_item_quantity=INT,
    total_purchase_usd=DOUBLE,
)

TRANSACTIONS = schema(**_ORDER_COLUMNS, transaction_timestamp=STRING, utc_date=DATE)
SILVER_TRANSACTIONS = schema(
    **_ORDER_COLUMNS, timestamp=TIMESTAMP, utc_date=DATE, last_modified=STRING
)

USERS = schema(
    user_id=BIGINT,
    email=STRING,
    region=STRING,
    tier=STRING,
    account_status=STRING,
    signup_date=DATE,
    updated_at=TIMESTAMP,
    utc_date=DATE,
)

PRODUCTS = schema(product_id=STRING, price=DOUBLE, category=STRING, utc_date=DATE)

CONTROL_TOTALS = schema(utc_date=DATE, metric=STRING, expected=BIGINT)

SALES_REPORT = schema(
    transaction_year=INT,
    transaction_month=INT,
    total_items_sold=BIGINT,
    total_sale=DOUBLE,
    percentage_difference=STRING,
)
