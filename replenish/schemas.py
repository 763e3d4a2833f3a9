"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


# The raw order-line export as the ingest job receives it.
ORDER_LINES = _s(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("order_ts", StringType()),
    ("category_id", IntegerType()),
    ("category_name", StringType()),
    ("department_name", StringType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_price", DoubleType()),
    ("quantity", LongType()),
    ("sales", DoubleType()),
    ("discount_rate", DoubleType()),
    ("discount_amount", DoubleType()),
    ("late_delivery_risk", IntegerType()),
    ("days_shipping_real", IntegerType()),
    ("days_shipping_scheduled", IntegerType()),
    ("delivery_status", StringType()),
    ("order_status", StringType()),
    ("shipping_mode", StringType()),
    ("customer_id", LongType()),
    ("customer_segment", StringType()),
    ("market", StringType()),
    ("order_region", StringType()),
    ("order_country", StringType()),
    ("customer_note", StringType()),
    ("ingest_ts", TimestampType()),
)

# The wholesale channel exports fewer columns.
WHOLESALE_LINES = StructType([ORDER_LINES[name] for name in (
    "order_item_id", "order_ts", "category_id", "category_name", "product_id", "quantity", "sales",
    "discount_rate", "late_delivery_risk", "ingest_ts",
)])

CATEGORIES = _s(
    ("category_id", IntegerType()),
    ("category_name", StringType()),
    ("department_id", IntegerType()),
    ("department_name", StringType()),
)

INVENTORY_REQUESTS = _s(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("category_name", StringType()),
    ("lead_time_days", IntegerType()),
    ("service_level", DoubleType()),
    ("order_cost", DoubleType()),
    ("holding_cost", DoubleType()),
)

FORECAST_REQUESTS = _s(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("category_name", StringType()),
    ("days", IntegerType()),
)

# Typed order lines: the six columns demand planning uses, plus the line id.
TYPED_LINES = _s(
    ("order_item_id", LongType()),
    ("category", StringType()),
    ("order_ts", TimestampNTZType()),
    ("quantity", LongType()),
    ("sales", DoubleType()),
    ("discount_rate", DoubleType()),
    ("late_flag", IntegerType()),
)

DAILY_DEMAND = _s(
    ("category", StringType()),
    ("order_date", DateType()),
    ("quantity", LongType()),
    ("sales", DoubleType()),
    ("avg_discount_rate", DoubleType()),
    ("late_delivery_risk", DoubleType()),
)

SPLIT = _s(
    ("category", StringType()),
    ("order_date", DateType()),
    ("quantity", LongType()),
    ("is_train", BooleanType()),
    ("cutoff_date", DateType()),
)
