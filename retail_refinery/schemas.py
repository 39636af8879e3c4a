"""Column layouts of the raw exports and the cleaned tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw table names as exported by the marketplace, keyed by the entity they hold.
RAW_TABLE_NAMES = {
    "customers": "shop_customers",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "products": "shop_products",
}
ORDER_FEED_TABLE = "shop_order_exports"

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
]

ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS]

ITEM_COLUMNS = [
    "order_item_id",
    "order_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
]
ITEM_AMOUNT_COLUMNS = ["price", "freight_value"]

# Product measures; the "lenght" spelling is the exporter's real column name.
PRODUCT_MEASURE_COLUMNS = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
PRODUCT_COLUMNS = ["product_id", "product_category_name", *PRODUCT_MEASURE_COLUMNS]

FEED_COLUMNS = ["export_id", "exported_at", *ORDER_COLUMNS]

RAW_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "orders": ORDER_COLUMNS,
    "order_items": ITEM_COLUMNS,
    "products": PRODUCT_COLUMNS,
}


def text_schema(columns: list[str]) -> StructType:
    """All-text schema, the shape every raw export arrives in."""
    return StructType([StructField(c, StringType(), True) for c in columns])


RAW_SCHEMAS = {name: text_schema(cols) for name, cols in RAW_COLUMNS.items()}

TYPED_ORDER_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ["order_id", "customer_id", "order_status"]]
    + [StructField(c, TimestampNTZType(), True) for c in ORDER_TIME_COLUMNS]
)

TYPED_ITEM_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ["order_item_id", "order_id", "product_id", "seller_id"]]
    + [
        StructField("shipping_limit_date", TimestampNTZType(), True),
        StructField("price", DoubleType(), True),
        StructField("freight_value", DoubleType(), True),
    ]
)

CLEAN_ORDER_SCHEMA = StructType(
    list(TYPED_ORDER_SCHEMA.fields)
    + [
        StructField("delayed_days", LongType(), True),
        StructField("order_completed", BooleanType(), False),
        StructField("order_shipped", BooleanType(), False),
        StructField("order_approved", BooleanType(), False),
        StructField("order_total", DoubleType(), False),
        StructField("total_freight", DoubleType(), False),
        StructField("num_items", LongType(), False),
        StructField("customer_unique_id", StringType(), True),
    ]
)

CLEAN_CUSTOMER_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in CUSTOMER_COLUMNS]
    + [
        StructField("first_order_date", TimestampNTZType(), True),
        StructField("last_order_date", TimestampNTZType(), True),
        StructField("num_orders", LongType(), False),
        StructField("total_revenue", DoubleType(), False),
        StructField("active", BooleanType(), False),
    ]
)

CLEAN_PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", StringType(), True),
        StructField("product_category_name", StringType(), True),
    ]
    + [StructField(c, DoubleType(), True) for c in PRODUCT_MEASURE_COLUMNS]
    + [StructField("product_volume_cm3", DoubleType(), True)]
)
