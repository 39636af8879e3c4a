"""Single cleaning steps run on their own over the raw tables.

Each view exposes one building block of the cleaning jobs (a parse, a flag, a lookup, a
join, a check) over whole tables, so a step can be inspected or reused without running the
job around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.functions.text import nullify_missing
from retail_refinery.operators.aggregates import activity_cutoff, customer_lifetime, order_totals, value_counts
from retail_refinery.operators.features import ORDER_PRESENCE_FLAGS, active_flag, with_delivery_delay, with_presence_flags
from retail_refinery.operators.lookup import lookup
from retail_refinery.operators.profiling import describe_numeric, table_shape
from retail_refinery.operators.quality import check_unique, non_negative_violations
from retail_refinery.operators.cleaning import fill_defaults
from retail_refinery.plans.cleaning import (
    clean_orders,
    coerce_product_measures,
    person_of_account,
    products_null_form,
    typed_order_items,
    typed_orders,
)
from retail_refinery.plans.duckdb_expr import amt, days_floor, ts, txt
from retail_refinery.schemas import ORDER_TIME_COLUMNS, PRODUCT_MEASURE_COLUMNS, RAW_COLUMNS, RAW_TABLE_NAMES
from retail_refinery.sources.raw import read_raw_table, read_raw_tables


def coerce_timestamps_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id and the five order times parsed, one row per raw order row."""
    return typed_orders(read_raw_table(spark, tables_dir, "orders")).select("order_id", *ORDER_TIME_COLUMNS)


COERCE_TIMESTAMPS_SQL = "SELECT order_id, " + ", ".join(f"{ts(txt(c))} AS {c}" for c in ORDER_TIME_COLUMNS) + " FROM shop_orders"


def presence_flags_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id with ``order_completed``, ``order_shipped`` and ``order_approved``."""
    flagged = typed_orders(read_raw_table(spark, tables_dir, "orders")).transform(with_presence_flags, ORDER_PRESENCE_FLAGS)
    return flagged.select("order_id", *ORDER_PRESENCE_FLAGS)


PRESENCE_FLAGS_SQL = f"""
SELECT order_id, {ts(txt('order_delivered_customer_date'))} IS NOT NULL AS order_completed,
       {ts(txt('order_delivered_carrier_date'))} IS NOT NULL AS order_shipped,
       {ts(txt('order_approved_at'))} IS NOT NULL AS order_approved
FROM shop_orders
"""


def delivery_delay_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id with ``delayed_days``, floored whole days after the estimated delivery."""
    return typed_orders(read_raw_table(spark, tables_dir, "orders")).transform(with_delivery_delay).select(
        "order_id", "delayed_days"
    )


DELIVERY_DELAY_SQL = f"""
SELECT order_id, {days_floor(ts(txt('order_estimated_delivery_date')), ts(txt('order_delivered_customer_date')))} AS delayed_days
FROM shop_orders
"""


def default_quantity_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item line keys with ``quantity`` 1: every line is one unit."""
    items = typed_order_items(read_raw_table(spark, tables_dir, "order_items"))
    return items.select("order_id", "order_item_id", F.lit(1).cast("long").alias("quantity"))


DEFAULT_QUANTITY_SQL = f"SELECT {txt('order_id')} AS order_id, {txt('order_item_id')} AS order_item_id, CAST(1 AS BIGINT) AS quantity FROM shop_order_items"


def lookup_customer_identity_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order row with its buyer's ``customer_unique_id`` (greatest non-null among the
    account's rows); duplicate account rows never multiply orders."""
    raw = read_raw_tables(spark, tables_dir)
    orders = typed_orders(raw.orders).select("order_id", "customer_id")
    return lookup(orders, person_of_account(raw.customers), "customer_id", "customer_unique_id").select(
        "order_id", "customer_id", "customer_unique_id"
    )


LOOKUP_CUSTOMER_IDENTITY_SQL = f"""
WITH p AS (SELECT {txt('customer_id')} AS customer_id, MAX({txt('customer_unique_id')}) AS uid
           FROM shop_customers WHERE {txt('customer_id')} IS NOT NULL GROUP BY 1)
SELECT o.order_id, {txt('o.customer_id')} AS customer_id, p.uid AS customer_unique_id
FROM shop_orders o LEFT JOIN p ON {txt('o.customer_id')} = p.customer_id
"""


def join_order_totals_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order row with its item totals; orders without items get 0, items of unknown
    orders drop out."""
    raw = read_raw_tables(spark, tables_dir)
    totals = order_totals(typed_order_items(raw.order_items))
    joined = typed_orders(raw.orders).select("order_id").join(totals, "order_id", "left")
    return joined.select(
        "order_id",
        F.coalesce("order_total", F.lit(0.0)).alias("order_total"),
        F.coalesce("total_freight", F.lit(0.0)).alias("total_freight"),
        F.coalesce("num_items", F.lit(0).cast("long")).alias("num_items"),
    )


JOIN_ORDER_TOTALS_SQL = f"""
WITH t AS (
  SELECT {txt('order_id')} AS order_id,
         {('SUM(TRY_CAST(' + amt(txt('price')) + ' AS DECIMAL(28,6)))')} AS total,
         {('SUM(TRY_CAST(' + amt(txt('freight_value')) + ' AS DECIMAL(28,6)))')} AS freight,
         COUNT(DISTINCT {txt('order_item_id')}) AS n
  FROM shop_order_items WHERE {txt('order_id')} IS NOT NULL GROUP BY 1
)
SELECT o.order_id, CAST(COALESCE(t.total, 0) AS DOUBLE) AS order_total, CAST(COALESCE(t.freight, 0) AS DOUBLE) AS total_freight,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS num_items
FROM shop_orders o LEFT JOIN t ON o.order_id = t.order_id
"""


def active_flag_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: ``last_order_date``, the activity ``cutoff`` and ``active``."""
    raw = read_raw_tables(spark, tables_dir)
    orders = clean_orders(raw.orders, raw.order_items, raw.customers)
    cutoff = activity_cutoff(typed_orders(raw.orders)).select("cutoff").scalar()
    return customer_lifetime(orders).select(
        "customer_unique_id", "last_order_date", cutoff.alias("cutoff"), active_flag(F.col("last_order_date"), cutoff).alias("active")
    )


ACTIVE_FLAG_SQL = f"""
WITH p AS (SELECT {txt('customer_id')} AS customer_id, MAX({txt('customer_unique_id')}) AS uid
           FROM shop_customers WHERE {txt('customer_id')} IS NOT NULL GROUP BY 1),
o AS (SELECT p.uid, {ts(txt('order_purchase_timestamp'))} AS t FROM shop_orders LEFT JOIN p ON {txt('shop_orders.customer_id')} = p.customer_id),
c AS (SELECT MAX(t) - INTERVAL 365 DAY AS cutoff FROM o)
SELECT uid AS customer_unique_id, MAX(t) AS last_order_date, (SELECT cutoff FROM c) AS cutoff,
       COALESCE(MAX(t) >= (SELECT cutoff FROM c), false) AS active
FROM o WHERE uid IS NOT NULL GROUP BY 1
"""


def table_shape_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table: ``row_count`` and ``column_count``."""
    parts = [
        table_shape(df).select(F.lit(RAW_TABLE_NAMES[e]).alias("table_name"), "row_count", "column_count")
        for e, df in read_raw_tables(spark, tables_dir).as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{RAW_TABLE_NAMES[e]}' AS table_name, COUNT(*) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count FROM {RAW_TABLE_NAMES[e]}"
    for e, cols in RAW_COLUMNS.items()
)

# (table entity, key columns) of the declared primary keys.
DECLARED_KEYS = [
    ("customers", ["customer_id"]),
    ("orders", ["order_id"]),
    ("products", ["product_id"]),
    ("order_items", ["order_id", "order_item_id"]),
]


def distinct_keys_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared key: ``rows`` of its table and ``distinct_keys``, distinct non-missing key
    values (a composite key counts when all parts are present)."""
    tables = read_raw_tables(spark, tables_dir).as_dict()
    parts = []
    for entity, cols in DECLARED_KEYS:
        present = F.lit(True)
        for c in cols:
            present = present & nullify_missing(F.col(c)).isNotNull()
        key = F.struct(*[nullify_missing(F.col(c)) for c in cols])
        parts.append(
            tables[entity].agg(
                F.lit(RAW_TABLE_NAMES[entity]).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.when(present, key)).alias("distinct_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DISTINCT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{RAW_TABLE_NAMES[e]}' AS table_name, '{','.join(cols)}' AS key_columns, COUNT(*) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(txt(c) for c in cols)} FROM {RAW_TABLE_NAMES[e]} "
    f"WHERE {' AND '.join(txt(c) + ' IS NOT NULL' for c in cols)})) AS distinct_keys FROM {RAW_TABLE_NAMES[e]}"
    for e, cols in DECLARED_KEYS
)


def check_unique_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared key: ``violations`` (rows minus distinct key tuples, nulls equal) and
    ``passed``. Reports only; the product job gates on its row."""
    tables = read_raw_tables(spark, tables_dir).as_dict()
    parts = [
        check_unique(tables[e].select(*[nullify_missing(F.col(c)).alias(c) for c in cols]), cols).select(
            F.lit(RAW_TABLE_NAMES[e]).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "violations", "passed"
        )
        for e, cols in DECLARED_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{RAW_TABLE_NAMES[e]}' AS table_name, '{','.join(cols)}' AS key_columns, "
    f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(txt(c) for c in cols)} FROM {RAW_TABLE_NAMES[e]})) AS violations, "
    f"COUNT(*) = (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(txt(c) for c in cols)} FROM {RAW_TABLE_NAMES[e]})) AS passed "
    f"FROM {RAW_TABLE_NAMES[e]}"
    for e, cols in DECLARED_KEYS
)

NON_NEGATIVE_COLUMNS = [("order_items", "price"), ("order_items", "freight_value"), ("products", "product_photos_qty")]


def check_non_negative_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checked amount (item price and freight, product photo count, as parsed before any
    cleaning): ``violations`` (missing, unparseable or negative) and ``passed``."""
    tables = read_raw_tables(spark, tables_dir).as_dict()
    parts = []
    for entity in ("order_items", "products"):
        cols = [c for e, c in NON_NEGATIVE_COLUMNS if e == entity]
        typed = tables[entity].select(*[nullify_missing(F.col(c)).alias(c) for c in cols])
        from retail_refinery.operators.cleaning import coerce_numerics

        wide = typed.transform(coerce_numerics, cols).agg(*[non_negative_violations(c).alias(c) for c in cols])
        structs = [
            F.struct(
                F.lit(RAW_TABLE_NAMES[entity]).alias("table_name"), F.lit(c).alias("check_column"), F.col(c).alias("violations")
            )
            for c in cols
        ]
        parts.append(wide.select(F.inline(F.array(*structs))))
    return parts[0].unionByName(parts[1]).withColumn("passed", F.col("violations") == 0)


CHECK_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{RAW_TABLE_NAMES[e]}' AS table_name, '{c}' AS check_column, "
    f"COUNT(*) FILTER (WHERE NOT COALESCE({amt(txt(c))} >= 0, false)) AS violations, "
    f"COUNT(*) FILTER (WHERE NOT COALESCE({amt(txt(c))} >= 0, false)) = 0 AS passed FROM {RAW_TABLE_NAMES[e]}"
    for e, c in NON_NEGATIVE_COLUMNS
)


def value_counts_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency ``n`` of each non-missing raw ``order_status`` text, exactly as written."""
    orders = read_raw_table(spark, tables_dir, "orders").select(nullify_missing(F.col("order_status")).alias("order_status"))
    return value_counts(orders, "order_status")


VALUE_COUNTS_SQL = f"""
SELECT {txt('order_status')} AS order_status, COUNT(*) AS n FROM shop_orders
WHERE {txt('order_status')} IS NOT NULL GROUP BY 1
"""


def describe_numeric_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, exact quartiles and max of the seven product
    measures as parsed (zeros and negatives included)."""
    return describe_numeric(coerce_product_measures(read_raw_table(spark, tables_dir, "products")), PRODUCT_MEASURE_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(v) AS count,
       CAST(SUM(CAST(v AS DECIMAL(28,6))) AS DOUBLE) / NULLIF(COUNT(v), 0) AS mean, stddev_samp(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, MAX(v) AS max
FROM (SELECT {amt(txt(c))} AS v FROM shop_products)"""
    for c in PRODUCT_MEASURE_COLUMNS
)


def product_volume_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product id, the three dimensions after non-positive values are nulled, and the volume
    (null when a dimension is missing)."""
    dims = ["product_length_cm", "product_height_cm", "product_width_cm"]
    return products_null_form(read_raw_table(spark, tables_dir, "products")).select("product_id", *dims, "product_volume_cm3")


def _positive(c: str) -> str:
    return f"(CASE WHEN {amt(txt(c))} > 0 THEN {amt(txt(c))} END)"


PRODUCT_VOLUME_SQL = (
    f"SELECT {txt('product_id')} AS product_id, {_positive('product_length_cm')} AS product_length_cm, "
    f"{_positive('product_height_cm')} AS product_height_cm, {_positive('product_width_cm')} AS product_width_cm, "
    f"{_positive('product_length_cm')} * {_positive('product_height_cm')} * {_positive('product_width_cm')} AS product_volume_cm3 "
    "FROM shop_products"
)


def fill_category_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product id and category, a missing category filled with ``'unknown'``."""
    products = read_raw_table(spark, tables_dir, "products").select(
        nullify_missing(F.col("product_id")).alias("product_id"),
        nullify_missing(F.col("product_category_name")).alias("product_category_name"),
    )
    return fill_defaults(products, {"product_category_name": "unknown"})


FILL_CATEGORY_SQL = (
    f"SELECT {txt('product_id')} AS product_id, COALESCE({txt('product_category_name')}, 'unknown') AS product_category_name "
    "FROM shop_products"
)
