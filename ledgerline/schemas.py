"""Declared schemas of the stored tables and of the feed.

Tables are always read with these schemas so that columns bind by name and
types never depend on inference.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SELLERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

ORDER_VERSIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("cost", MONEY),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "sellers": SELLERS,
    "order_versions": ORDER_VERSIONS,
    "order_items": ORDER_ITEMS,
    "feed_lines": FEED_LINES,
}

ORDER_COLUMNS = [f.name for f in ORDER_VERSIONS.fields]
ITEM_COLUMNS = [f.name for f in ORDER_ITEMS.fields]

# Columns of the order-line export, in published order.
EXPORT_COLUMNS = [
    "order_id",
    "date",
    "channel",
    "seller",
    "external_id",
    "sku",
    "qty",
    "revenue",
    "cost",
    "margin",
    "status",
]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("seller", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("margin", MONEY),
        T.StructField("status", T.StringType()),
    ]
)

# The six statuses of an order version, in lifecycle order.
STATUSES = ["created", "paid", "prod_started", "shipped", "delivered", "cancelled"]
# The five funnel stages.
STAGES = ["created", "paid", "prod_started", "shipped", "delivered"]
