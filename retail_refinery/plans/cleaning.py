"""The cleaning transformations of the four raw exports, as lazy DataFrame plans.

Inputs are raw tables with every column as text. Nothing here writes or collects; the jobs
in :mod:`retail_refinery.plans.jobs` add gates and outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_refinery.functions.text import is_missing, nullify_missing
from retail_refinery.operators.aggregates import activity_cutoff, customer_lifetime, order_totals
from retail_refinery.operators.cleaning import (
    coerce_numerics,
    coerce_timestamps,
    fill_defaults,
    nullify_missing_text,
    nullify_non_positive,
)
from retail_refinery.operators.features import (
    ORDER_PRESENCE_FLAGS,
    active_flag,
    with_delivery_delay,
    with_presence_flags,
    with_quantity,
    with_sales,
    with_volume,
)
from retail_refinery.operators.lookup import left_join_on_key, lookup
from retail_refinery.operators.quality import check_non_negative, non_negative_violations
from retail_refinery.schemas import (
    CLEAN_CUSTOMER_SCHEMA,
    CLEAN_ORDER_SCHEMA,
    CLEAN_PRODUCT_SCHEMA,
    CUSTOMER_COLUMNS,
    ITEM_AMOUNT_COLUMNS,
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    ORDER_TIME_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_MEASURE_COLUMNS,
)


def typed_orders(orders: DataFrame) -> DataFrame:
    """Raw orders with missing text nulled and the five time columns parsed."""
    return (
        orders.select(*ORDER_COLUMNS)
        .transform(nullify_missing_text, ORDER_COLUMNS)
        .transform(coerce_timestamps, ORDER_TIME_COLUMNS)
    )


def typed_order_items(items: DataFrame) -> DataFrame:
    """Raw items typed: ids as text, shipping deadline parsed, price and freight as doubles.
    No row is dropped; negative amounts stay as parsed."""
    return (
        items.select(*ITEM_COLUMNS)
        .transform(nullify_missing_text, ITEM_COLUMNS)
        .transform(coerce_timestamps, ["shipping_limit_date"])
        .transform(coerce_numerics, ITEM_AMOUNT_COLUMNS)
    )


def line_sales(items: DataFrame) -> DataFrame:
    """Per item line: parsed price, a quantity of one and sales = price x quantity."""
    return (
        typed_order_items(items)
        .transform(with_quantity)
        .transform(with_sales)
        .select("order_id", "order_item_id", "price", "quantity", "sales")
    )


def person_of_account(customers: DataFrame) -> DataFrame:
    """``customer_id`` -> ``customer_unique_id``, the greatest non-null one if rows disagree."""
    return customers.select(
        nullify_missing(F.col("customer_id")).alias("customer_id"),
        nullify_missing(F.col("customer_unique_id")).alias("customer_unique_id"),
    )


def clean_orders(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per raw order row: parsed times, ``delayed_days``, presence flags, item totals
    (0 without items) and the buyer's ``customer_unique_id``.

    Items are rolled up to one row per order before the join, so the join never multiplies
    orders and hot orders are pre-aggregated map-side."""
    totals = order_totals(typed_order_items(items))
    out = (
        typed_orders(orders)
        .transform(with_delivery_delay)
        .transform(with_presence_flags, ORDER_PRESENCE_FLAGS)
        .join(totals, on="order_id", how="left")
        .transform(fill_defaults, {"order_total": 0.0, "total_freight": 0.0, "num_items": 0})
        .transform(lambda df: lookup(df, person_of_account(customers), "customer_id", "customer_unique_id"))
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_ORDER_SCHEMA.fields])


def clean_customers(
    customers: DataFrame, cleaned_orders: DataFrame, days: int = 365, purchases: DataFrame | None = None
) -> DataFrame:
    """One row per raw customer row with the person's lifetime metrics and activity flag.

    The cutoff (latest purchase over all orders minus ``days`` x 24 h) is an uncorrelated
    scalar subquery, evaluated once, over ``purchases`` (any frame with the parsed
    ``order_purchase_timestamp`` of every order row; the cleaned orders by default), so it can
    be read from one column instead of re-deriving the cleaned orders. Accounts without a
    person or without orders get null dates, 0 orders, 0.0 revenue and ``active = false``."""
    source = cleaned_orders if purchases is None else purchases
    cutoff = activity_cutoff(source, days).select("cutoff").scalar()
    metrics = customer_lifetime(cleaned_orders)
    out = (
        customers.select(*CUSTOMER_COLUMNS)
        .transform(nullify_missing_text, CUSTOMER_COLUMNS)
        .transform(left_join_on_key, metrics, "customer_unique_id")
        .transform(fill_defaults, {"num_orders": 0, "total_revenue": 0.0})
        .withColumn("active", active_flag(F.col("last_order_date"), cutoff))
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_CUSTOMER_SCHEMA.fields])


def coerce_product_measures(products: DataFrame) -> DataFrame:
    """Product measures parsed to doubles; unparseable text is null, zeros and negatives kept."""
    return (
        products.select(*PRODUCT_COLUMNS)
        .transform(nullify_missing_text, ["product_id", "product_category_name"])
        .transform(coerce_numerics, PRODUCT_MEASURE_COLUMNS)
    )


def products_null_form(products: DataFrame) -> DataFrame:
    """Measures parsed, values ``<= 0`` nulled and volume derived, before any default is filled.
    Nulling comes first, so two negative dimensions give a null volume, never a positive one."""
    return coerce_product_measures(products).transform(nullify_non_positive, PRODUCT_MEASURE_COLUMNS).transform(with_volume)


def clean_products(products: DataFrame) -> DataFrame:
    """One row per raw product: measures parsed, non-positive values nulled, volume derived,
    then null measures and volume set to 0 and a missing category to ``'unknown'``."""
    defaults = {c: 0.0 for c in [*PRODUCT_MEASURE_COLUMNS, "product_volume_cm3"]}
    defaults["product_category_name"] = "unknown"
    out = products_null_form(products).transform(fill_defaults, defaults)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_PRODUCT_SCHEMA.fields])


def product_gates(cleaned_products: DataFrame) -> DataFrame:
    """Gate report of cleaned products: ``product_id`` unique (two null ids are a repeat) and
    every photo count ``>= 0``. One aggregate computes both, plus the row count."""
    key = F.struct(F.col("product_id"))
    wide = cleaned_products.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(key)).cast("long").alias("dup"),
        non_negative_violations("product_photos_qty").alias("neg"),
    )
    checks = F.array(
        F.struct(F.lit("unique(product_id)").alias("check_name"), F.col("dup").alias("violations")),
        F.struct(F.lit("non_negative(product_photos_qty)").alias("check_name"), F.col("neg").alias("violations")),
    )
    return wide.select("rows", F.inline(checks)).withColumn("passed", F.col("violations") == 0)


def item_amount_gate(typed_items: DataFrame) -> DataFrame:
    """Gate report of typed items: per ``check_column`` ('price', 'freight_value') the
    ``violations`` (null, unparseable or negative amounts; repeats each count) and ``passed``."""
    return check_non_negative(typed_items, ITEM_AMOUNT_COLUMNS)


def quarantine_order_items(items: DataFrame) -> DataFrame:
    """Typed items with ``quarantined`` and ``reason``: a row is quarantined when its price or
    freight is missing, unparseable or negative; ``reason`` names the failing amounts."""
    typed = typed_order_items(items)
    bad = {c: ~F.coalesce(F.col(c) >= 0, F.lit(False)) for c in ITEM_AMOUNT_COLUMNS}
    reason = F.concat_ws(",", *[F.when(bad[c], F.lit(c)) for c in ITEM_AMOUNT_COLUMNS])
    quarantined = bad["price"] | bad["freight_value"]
    return typed.withColumns(
        {"quarantined": quarantined, "reason": F.when(quarantined, reason)}
    )


PROFILE_COLUMNS = [
    "table_name",
    "position",
    "column_name",
    "data_type",
    "non_null_count",
    "missing_count",
    "row_count",
    "column_count",
]


def profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile one raw table in a single aggregate: per column its position, type, non-null and
    missing counts (missing = null or a missing-value token), and the table's shape."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(F.col(f"`{f.name}`"))).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"m{i}").cast("long").alias("missing_count"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long").alias("row_count"),
        F.inline(F.array(*structs)),
    ).select(
        "table_name",
        "position",
        "column_name",
        "data_type",
        (F.col("row_count") - F.col("missing_count")).alias("non_null_count"),
        "missing_count",
        "row_count",
        F.lit(len(fields)).cast("int").alias("column_count"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several raw tables in one report."""
    parts = [profile_table(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
