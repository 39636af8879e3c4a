"""Reports over order item lines: sellers, products, categories and amounts.

Item lines are the largest table and sellers and products are skewed (one seller can hold a
large share of all lines). Every report therefore aggregates lines per seller or product
first, where map-side partial aggregation collapses hot keys, and only joins the much
smaller per-key result with a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.functions.money import exact_sum, merged_sum, partial_sum, total_of
from retail_refinery.functions.text import is_present
from retail_refinery.operators.lookup import left_join_on_key
from retail_refinery.operators.profiling import describe_numeric, preview
from retail_refinery.plans.cleaning import line_sales, typed_order_items
from retail_refinery.plans.duckdb_expr import amt, ts, txt, xsum
from retail_refinery.plans.tables import category_of_product, distinct_orders
from retail_refinery.sources.raw import read_raw_table


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_order_items(read_raw_table(spark, tables_dir, "order_items"))


def seller_sales(items: DataFrame) -> DataFrame:
    """Per non-null seller: ``lines``, distinct ``orders``, ``revenue`` and ``freight``.

    The distinct order count is planned as a de-duplication on (seller, order) followed by a
    count per seller, so a hot seller never funnels its raw lines into one task."""
    return (
        typed_order_items(items.where(is_present("seller_id")))
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            exact_sum("price").alias("revenue"),
            exact_sum("freight_value").alias("freight"),
        )
    )


def seller_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_sales(read_raw_table(spark, tables_dir, "order_items"))


SELLER_SALES_SQL = f"""
SELECT {txt('seller_id')} AS seller_id,
       COUNT(*) AS lines,
       COUNT(DISTINCT {txt('order_id')}) AS orders,
       {xsum(amt(txt('price')))} AS revenue,
       {xsum(amt(txt('freight_value')))} AS freight
FROM shop_order_items
WHERE {txt('seller_id')} IS NOT NULL
GROUP BY 1
"""


def top_sellers_by_revenue(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the greatest revenue (ties by seller id), ranked, with their
    ``share`` of the revenue of all sellers."""
    per_seller = (
        typed_order_items(items.where(is_present("seller_id")))
        .groupBy("seller_id")
        .agg(partial_sum("price").alias("price_sum"))
        .withColumn("revenue", total_of("price_sum"))
    )
    total = per_seller.agg(merged_sum("price_sum")).scalar()
    top = preview(per_seller, n, [F.col("revenue").desc(), F.col("seller_id").asc()])
    return top.select(
        "rank",
        "seller_id",
        "revenue",
        F.try_divide(F.col("revenue"), total).alias("share"),
    )


def top_sellers_by_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_sellers_by_revenue(read_raw_table(spark, tables_dir, "order_items"))


TOP_SELLERS_BY_REVENUE_SQL = f"""
WITH s AS (
  SELECT {txt('seller_id')} AS seller_id,
         COALESCE(SUM(TRY_CAST({amt(txt('price'))} AS DECIMAL(28,6))), 0) AS rev
  FROM shop_order_items WHERE {txt('seller_id')} IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, seller_id) AS INTEGER) AS rank,
       seller_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev / NULLIF((SELECT SUM(rev) FROM s), 0) AS DOUBLE) AS share
FROM s ORDER BY rev DESC, seller_id LIMIT 10
"""


def _per_product(items: DataFrame, where: F.Column | None = None, present: str | None = None) -> DataFrame:
    typed = typed_order_items(items.where(is_present(present)) if present else items)
    if where is not None:
        typed = typed.where(where)
    return typed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        partial_sum("price").alias("price_sum"),
        partial_sum("freight_value").alias("freight_sum"),
    )


def _with_category(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product category; unmatched (or null) product ids get a null category."""
    return left_join_on_key(per_product, category_of_product(products), "product_id")


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: item ``lines``, ``revenue`` and distinct ``products``.

    Lines are rolled up per product before the join with the category map, so the join sees
    one row per product whatever the skew of the item table."""
    per_product = _with_category(_per_product(items), products)
    return per_product.groupBy("product_category_name").agg(
        F.sum("lines").cast("long").alias("lines"),
        merged_sum("price_sum").alias("revenue"),
        F.count("product_id").alias("products"),
    )


def category_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_revenue(
        read_raw_table(spark, tables_dir, "order_items"), read_raw_table(spark, tables_dir, "products")
    )


_CATEGORY_CTE = f"""
cat AS (
  SELECT {txt('product_id')} AS product_id,
         COALESCE(MAX({txt('product_category_name')}), 'unknown') AS product_category_name
  FROM shop_products WHERE {txt('product_id')} IS NOT NULL GROUP BY 1
),
it AS (
  SELECT {txt('product_id')} AS product_id, {txt('seller_id')} AS seller_id,
         {amt(txt('price'))} AS price, {amt(txt('freight_value'))} AS freight_value
  FROM shop_order_items
)"""

CATEGORY_REVENUE_SQL = f"""
WITH {_CATEGORY_CTE}
SELECT cat.product_category_name, COUNT(*) AS lines, {xsum('it.price')} AS revenue,
       COUNT(DISTINCT it.product_id) AS products
FROM it LEFT JOIN cat ON it.product_id = cat.product_id
GROUP BY 1
"""


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, over lines with both amounts: ``lines``, ``price_sum``, ``freight_sum``
    and ``freight_share`` = freight / (price + freight), null when that sum is 0."""
    priced = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_product = _with_category(_per_product(items, priced), products)
    grouped = per_product.groupBy("product_category_name").agg(
        F.sum("lines").cast("long").alias("lines"),
        merged_sum("price_sum").alias("price_sum"),
        merged_sum("freight_sum").alias("freight_sum"),
    )
    return grouped.withColumn("freight_share", F.try_divide("freight_sum", F.col("price_sum") + F.col("freight_sum")))


def freight_share_by_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freight_share_by_category(
        read_raw_table(spark, tables_dir, "order_items"), read_raw_table(spark, tables_dir, "products")
    )


FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH {_CATEGORY_CTE},
g AS (
  SELECT cat.product_category_name, COUNT(*) AS lines,
         COALESCE(SUM(TRY_CAST(it.price AS DECIMAL(28,6))), 0) AS p,
         COALESCE(SUM(TRY_CAST(it.freight_value AS DECIMAL(28,6))), 0) AS f
  FROM it LEFT JOIN cat ON it.product_id = cat.product_id
  WHERE it.price IS NOT NULL AND it.freight_value IS NOT NULL
  GROUP BY 1
)
SELECT product_category_name, lines, CAST(p AS DOUBLE) AS price_sum, CAST(f AS DOUBLE) AS freight_sum,
       CAST(f / NULLIF(p + f, 0) AS DOUBLE) AS freight_share
FROM g
"""


def top_products(items: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most item lines (ties by product id), ranked, with revenue
    and category (``'unknown'`` when missing or unmatched). Only the ``n`` winners are joined
    with the product table."""
    per_product = _per_product(items, present="product_id")
    top = preview(per_product, n, [F.col("lines").desc(), F.col("product_id").asc()])
    return top.join(category_of_product(products), on="product_id", how="left").select(
        "rank",
        "product_id",
        F.col("lines").cast("long").alias("lines"),
        total_of("price_sum").alias("revenue"),
        F.coalesce(F.col("product_category_name"), F.lit("unknown")).alias("product_category_name"),
    )


def top_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(
        read_raw_table(spark, tables_dir, "order_items"), read_raw_table(spark, tables_dir, "products")
    )


TOP_PRODUCTS_SQL = f"""
WITH {_CATEGORY_CTE},
p AS (
  SELECT product_id, COUNT(*) AS lines, {xsum('price')} AS revenue
  FROM it WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, p.product_id) AS INTEGER) AS rank,
       p.product_id, lines, revenue, COALESCE(cat.product_category_name, 'unknown') AS product_category_name
FROM p LEFT JOIN cat ON p.product_id = cat.product_id
ORDER BY lines DESC, p.product_id LIMIT 20
"""


def approx_price_quantiles_by_category(items: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: priced ``lines`` and approximate ``p50`` and ``p90`` of price.

    Quantiles come from a fixed-size sketch per category (rank error about ``1/accuracy``),
    merged map-side, so a hot category costs no more memory than a small one."""
    priced = typed_order_items(items).where(F.col("price").isNotNull()).select("product_id", "price")
    joined = left_join_on_key(priced, category_of_product(products), "product_id")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        joined.groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "product_category_name",
            "lines",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


def approx_price_quantiles_by_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_price_quantiles_by_category(
        read_raw_table(spark, tables_dir, "order_items"), read_raw_table(spark, tables_dir, "products")
    )


def _items_with_order(items: DataFrame, orders: DataFrame, order_cols: list[F.Column]) -> DataFrame:
    """Typed items with a seller, inner-joined with one row per order carrying ``order_cols``."""
    per_order = distinct_orders(orders, "order_id", *order_cols)
    return typed_order_items(items.where(is_present("order_id") & is_present("seller_id"))).join(
        per_order, "order_id", "inner"
    )


def shipping_deadline_misses_by_seller(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: ``judged`` lines (seller, parsed deadline and a parsed carrier time of an
    existing order) and ``misses`` (carrier time after the deadline), with ``miss_share``."""
    joined = _items_with_order(items, orders, [F.col("order_delivered_carrier_date").alias("carrier")]).where(
        F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull() & F.col("carrier").isNotNull()
    )
    return (
        joined.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("judged"),
            F.count_if(F.col("carrier") > F.col("shipping_limit_date")).alias("misses"),
        )
        .withColumn("miss_share", (F.col("misses") / F.col("judged")).cast("double"))
    )


def shipping_deadline_misses_by_seller_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping_deadline_misses_by_seller(
        read_raw_table(spark, tables_dir, "order_items"), read_raw_table(spark, tables_dir, "orders")
    )


SHIPPING_DEADLINE_MISSES_BY_SELLER_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, {ts(txt('order_delivered_carrier_date'))} AS carrier FROM shop_orders),
it AS (SELECT {txt('seller_id')} AS seller_id, {txt('order_id')} AS order_id,
              {ts(txt('shipping_limit_date'))} AS lim FROM shop_order_items)
SELECT seller_id, COUNT(*) AS judged, COUNT(*) FILTER (WHERE carrier > lim) AS misses,
       CAST(COUNT(*) FILTER (WHERE carrier > lim) AS DOUBLE) / COUNT(*) AS miss_share
FROM it JOIN o ON it.order_id = o.order_id
WHERE seller_id IS NOT NULL AND lim IS NOT NULL AND carrier IS NOT NULL
GROUP BY 1
"""


def seller_monthly_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (seller, purchase month of the order): item ``lines`` and ``revenue``. Lines of
    unknown orders or orders without a parsed purchase time are left out."""
    from retail_refinery.functions.time import month_text

    joined = _items_with_order(items, orders, [month_text("order_purchase_timestamp").alias("month")]).where(
        F.col("seller_id").isNotNull() & F.col("month").isNotNull()
    )
    return joined.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("price").alias("revenue")
    )


def seller_monthly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_monthly_sales(
        read_raw_table(spark, tables_dir, "order_items"), read_raw_table(spark, tables_dir, "orders")
    )


SELLER_MONTHLY_SALES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, strftime({ts(txt('order_purchase_timestamp'))}, '%Y-%m') AS month FROM shop_orders),
it AS (SELECT {txt('seller_id')} AS seller_id, {txt('order_id')} AS order_id, {amt(txt('price'))} AS price
       FROM shop_order_items)
SELECT seller_id, month, COUNT(*) AS lines, {xsum('price')} AS revenue
FROM it JOIN o ON it.order_id = o.order_id
WHERE seller_id IS NOT NULL AND month IS NOT NULL
GROUP BY 1, 2
"""


def late_delivery_rate_by_seller(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller linked to existing orders: ``delivered_orders`` (distinct linked orders with
    a delivery delay), ``late_orders`` (delay > 0) and ``late_share``."""
    from retail_refinery.operators.features import with_delivery_delay

    links = (
        typed_order_items(items.where(is_present("seller_id") & is_present("order_id")))
        .select("seller_id", "order_id")
        .distinct()
    )
    per_order = distinct_orders(
        orders, "order_id", "order_estimated_delivery_date", "order_delivered_customer_date"
    ).transform(with_delivery_delay).select("order_id", "delayed_days")
    joined = links.join(per_order, "order_id", "inner")
    grouped = joined.groupBy("seller_id").agg(
        F.count("delayed_days").alias("delivered_orders"),
        F.count_if(F.col("delayed_days") > 0).alias("late_orders"),
    )
    return grouped.withColumn(
        "late_share", F.try_divide(F.col("late_orders"), F.when(F.col("delivered_orders") > 0, F.col("delivered_orders"))).cast("double")
    )


def late_delivery_rate_by_seller_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_delivery_rate_by_seller(
        read_raw_table(spark, tables_dir, "order_items"), read_raw_table(spark, tables_dir, "orders")
    )


LATE_DELIVERY_RATE_BY_SELLER_SQL = f"""
WITH l AS (SELECT DISTINCT {txt('seller_id')} AS seller_id, {txt('order_id')} AS order_id FROM shop_order_items
           WHERE {txt('seller_id')} IS NOT NULL AND {txt('order_id')} IS NOT NULL),
o AS (SELECT DISTINCT order_id,
             CAST(floor(date_diff('microsecond', {ts(txt('order_estimated_delivery_date'))},
                                  {ts(txt('order_delivered_customer_date'))}) / 86400000000.0) AS BIGINT) AS dd
      FROM shop_orders)
SELECT seller_id, COUNT(dd) AS delivered_orders, COUNT(*) FILTER (WHERE dd > 0) AS late_orders,
       CAST(COUNT(*) FILTER (WHERE dd > 0) AS DOUBLE) / NULLIF(COUNT(dd), 0) AS late_share
FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1
"""


def line_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_sales(read_raw_table(spark, tables_dir, "order_items"))


LINE_SALES_SQL = f"""
SELECT {txt('order_id')} AS order_id, {txt('order_item_id')} AS order_item_id,
       {amt(txt('price'))} AS price, CAST(1 AS BIGINT) AS quantity, {amt(txt('price'))} * 1 AS sales
FROM shop_order_items
"""


def describe_item_amounts(items: DataFrame, exact: bool = True) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of item ``price``,
    ``quantity`` and ``sales``; quartiles interpolated exactly or, with ``exact=False``, from
    a fixed-size sketch for very large tables."""
    return describe_numeric(line_sales(items), ["price", "quantity", "sales"], exact=exact)


def describe_item_amounts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_item_amounts(read_raw_table(spark, tables_dir, "order_items"))


def describe_item_amounts_approx_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item amount statistics with sketch quartiles, for item tables too large to sort."""
    return describe_item_amounts(read_raw_table(spark, tables_dir, "order_items"), exact=False)


DESCRIBE_ITEM_AMOUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, COUNT(v) AS count,
       CAST(SUM(CAST(v AS DECIMAL(28,6))) AS DOUBLE) / NULLIF(COUNT(v), 0) AS mean, stddev_samp(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, MAX(v) AS max
FROM (SELECT {expr} AS v FROM shop_order_items)"""
    for name, expr in [
        ("price", amt(txt("price"))),
        ("quantity", "CAST(1 AS DOUBLE)"),
        ("sales", f"{amt(txt('price'))} * 1"),
    ]
)


def typed_order_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _items(spark, tables_dir)


TYPED_ORDER_ITEMS_SQL = f"""
SELECT {txt('order_item_id')} AS order_item_id, {txt('order_id')} AS order_id,
       {txt('product_id')} AS product_id, {txt('seller_id')} AS seller_id,
       {ts(txt('shipping_limit_date'))} AS shipping_limit_date,
       {amt(txt('price'))} AS price, {amt(txt('freight_value'))} AS freight_value
FROM shop_order_items
"""


def check_item_key_unique(items: DataFrame) -> DataFrame:
    """One report row on item keys: ``rows``, ``distinct_pairs`` of (order_id, order_item_id)
    (nulls equal), ``violations``, ``exact_repeats`` (rows minus distinct full rows) and
    ``passed``. Reports only."""
    from retail_refinery.operators.cleaning import nullify_missing_text
    from retail_refinery.schemas import ITEM_COLUMNS

    text = items.select(*ITEM_COLUMNS).transform(nullify_missing_text, ITEM_COLUMNS)
    out = text.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("order_id", "order_item_id")).alias("distinct_pairs"),
        F.count_distinct(F.struct(*ITEM_COLUMNS)).alias("distinct_rows"),
    )
    return out.select(
        "rows",
        "distinct_pairs",
        (F.col("rows") - F.col("distinct_pairs")).alias("violations"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("rows") == F.col("distinct_pairs")).alias("passed"),
    )


def check_item_key_unique_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_item_key_unique(read_raw_table(spark, tables_dir, "order_items"))


CHECK_ITEM_KEY_UNIQUE_SQL = f"""
WITH t AS (SELECT {txt('order_item_id')} a, {txt('order_id')} b, {txt('product_id')} c, {txt('seller_id')} d,
                  {txt('shipping_limit_date')} e, {txt('price')} f, {txt('freight_value')} g FROM shop_order_items)
SELECT COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT b, a FROM t)) AS distinct_pairs,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT b, a FROM t)) AS violations,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t)) AS exact_repeats,
       COUNT(*) = (SELECT COUNT(*) FROM (SELECT DISTINCT b, a FROM t)) AS passed
FROM t
"""


def dim_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """The product dimension of the star schema: one row per product id with its category
    (greatest present text, ``'unknown'`` when none), the cleaned measures and volume
    (greatest cleaned value when rows of the id disagree, 0 when unknown) and the item
    ``lines`` and ``revenue`` the product has sold. Items are rolled up per product before the
    join, so popular products cost one row each."""
    from retail_refinery.plans.cleaning import clean_products
    from retail_refinery.schemas import PRODUCT_MEASURE_COLUMNS

    measures = [*PRODUCT_MEASURE_COLUMNS, "product_volume_cm3"]
    cleaned = (
        clean_products(products)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*[F.max(c).alias(c) for c in measures])
    )
    sold = _per_product(items, present="product_id").select(
        "product_id",
        F.col("lines").cast("long").alias("lines"),
        total_of("price_sum").alias("revenue"),
    )
    return (
        cleaned.join(category_of_product(products), "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            "product_category_name",
            *measures,
            F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        )
    )


def dim_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_products(read_raw_table(spark, tables_dir, "products"), read_raw_table(spark, tables_dir, "order_items"))


def _positive_or_zero(c: str) -> str:
    return f"COALESCE(CASE WHEN {amt(txt(c))} > 0 THEN {amt(txt(c))} END, 0.0)"


_DIMS = ["product_length_cm", "product_height_cm", "product_width_cm"]
_VOLUME = " * ".join(f"(CASE WHEN {amt(txt(c))} > 0 THEN {amt(txt(c))} END)" for c in _DIMS)

DIM_PRODUCTS_SQL = f"""
WITH {_CATEGORY_CTE},
m AS (
  SELECT {txt('product_id')} AS product_id,
         {", ".join(f"MAX({_positive_or_zero(c)}) AS {c}" for c in ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", *_DIMS])},
         MAX(COALESCE({_VOLUME}, 0.0)) AS product_volume_cm3
  FROM shop_products WHERE {txt('product_id')} IS NOT NULL GROUP BY 1
),
s AS (SELECT product_id, COUNT(*) AS lines, {xsum('price')} AS revenue FROM it WHERE product_id IS NOT NULL GROUP BY 1)
SELECT m.product_id, cat.product_category_name, m.product_name_lenght, m.product_description_lenght, m.product_photos_qty,
       m.product_weight_g, m.product_length_cm, m.product_height_cm, m.product_width_cm, m.product_volume_cm3,
       COALESCE(s.lines, 0) AS lines, COALESCE(s.revenue, 0.0) AS revenue
FROM m LEFT JOIN cat ON m.product_id = cat.product_id LEFT JOIN s ON m.product_id = s.product_id
"""
