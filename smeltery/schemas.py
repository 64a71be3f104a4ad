"""Schemas and keys for all landing sources.

Types are declared rather than inferred: inference costs a pass over the files, strips the leading
zeros of zip codes, and falls back to string for a whole column because of one bad value.
"""

from dataclasses import dataclass
from datetime import date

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

LANDED_AT = "landed_at"
INGESTED_AT = "_ingested_at"
PURCHASE_TIME = "order_purchase_timestamp"
PURCHASE_DATE = "purchase_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# The first purchase date that the orders pipeline loads, and the default date for the daily jobs.
START_DAY = date(2017, 5, 1)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Source:
    """A source table definition: its schema, ending in ``landed_at``, and its intended primary key."""

    name: str
    keys: tuple[str, ...]
    schema: StructType


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


ORDERS = Source(
    "orders",
    ("order_id",),
    _build_schema(
        order_id=_STRING,
        customer_id=_STRING,
        order_status=_STRING,
        order_purchase_timestamp=_TIMESTAMP,
        order_approved_at=_TIMESTAMP,
        order_delivered_carrier_date=_TIMESTAMP,
        order_delivered_customer_date=_TIMESTAMP,
        order_estimated_delivery_date=_TIMESTAMP,
        landed_at=_TIMESTAMP,
    ),
)

ORDER_ITEMS = Source(
    "order_items",
    ("order_id", "order_item_id"),
    _build_schema(
        order_id=_STRING,
        order_item_id=_LONG,
        product_id=_STRING,
        seller_id=_STRING,
        shipping_limit_date=_TIMESTAMP,
        price=_DOUBLE,
        freight_value=_DOUBLE,
        landed_at=_TIMESTAMP,
    ),
)

CUSTOMERS = Source(
    "customers",
    ("customer_id",),
    _build_schema(
        customer_id=_STRING,
        customer_unique_id=_STRING,
        customer_zip_code_prefix=_STRING,
        customer_city=_STRING,
        customer_state=_STRING,
        landed_at=_TIMESTAMP,
    ),
)

PRODUCTS = Source(
    "products",
    ("product_id",),
    _build_schema(
        product_id=_STRING,
        product_category_name=_STRING,
        product_name_length=_INT,
        product_description_length=_INT,
        product_photos_qty=_INT,
        product_weight_g=_INT,
        product_length_cm=_INT,
        product_height_cm=_INT,
        product_width_cm=_INT,
        landed_at=_TIMESTAMP,
    ),
)

STATUS_FEED = Source(
    "status_feed",
    ("client_id",),
    _build_schema(
        client_id=_LONG, client_name=_STRING, status=_STRING, landed_at=_TIMESTAMP
    ),
)

# Sources that arrive as full snapshots, so each load overwrites the previous one.
FULL_LOAD_SOURCES = (CUSTOMERS, PRODUCTS, ORDER_ITEMS)

SOURCES = {source.name: source for source in (ORDERS, *FULL_LOAD_SOURCES, STATUS_FEED)}

CSV_LINES_SCHEMA = _build_schema(file_name=_STRING, line_no=_LONG, line=_STRING)

TASK_ATTEMPTS_SCHEMA = _build_schema(
    task_name=_STRING, logical_date=DateType(), started_at=_TIMESTAMP, run_state=_STRING
)
