"""Reports over orders: status, time, delivery and fulfilment views.

Order rows that share an ``order_id`` are identical copies; reports that count orders reduce
them to one row per id first. Region reports take the buyer's region from the customer table
through a one-row-per-account lookup, so the join never multiplies orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.functions.money import exact_mean, exact_sum
from retail_refinery.functions.parse import parse_timestamp
from retail_refinery.functions.text import is_missing, normalise_status, nullify_missing
from retail_refinery.functions.time import elapsed_seconds, month_text
from retail_refinery.operators.aggregates import activity_cutoff, order_totals
from retail_refinery.operators.features import ORDER_PRESENCE_FLAGS, with_delivery_delay, with_presence_flags
from retail_refinery.operators.profiling import column_info, preview
from retail_refinery.operators.quantiles import exact_quantiles
from retail_refinery.plans.cleaning import clean_orders, typed_order_items, typed_orders
from retail_refinery.plans.duckdb_expr import amt, days_floor, missing, ts, txt, xmean, xsum
from retail_refinery.plans.tables import distinct_orders, region_of_account
from retail_refinery.schemas import ORDER_TIME_COLUMNS
from retail_refinery.sources.raw import RawTables, read_raw_table, read_raw_tables


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, "orders")


def _clean(raw: RawTables) -> DataFrame:
    return clean_orders(raw.orders, raw.order_items, raw.customers)


def order_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per distinct order id with its purchase time and item totals (0 without
    items): the part of the cleaned orders that order-level money reports need. Orders are
    de-duplicated before the join and the buyer lookup is skipped, as nothing here uses it."""
    totals = order_totals(typed_order_items(items))
    joined = distinct_orders(orders, "order_id", "order_purchase_timestamp").join(totals, "order_id", "left")
    return joined.select(
        "order_id",
        "order_purchase_timestamp",
        F.coalesce("order_total", F.lit(0.0)).alias("order_total"),
        F.coalesce("total_freight", F.lit(0.0)).alias("total_freight"),
        F.coalesce("num_items", F.lit(0).cast("long")).alias("num_items"),
    )


def project_order_columns(orders: DataFrame) -> DataFrame:
    """``order_id``, ``customer_id`` and ``order_status`` of every raw order row, text kept
    except that missing text is null. Only these three columns are read from storage."""
    return orders.select(*[nullify_missing(F.col(c)).alias(c) for c in ["order_id", "customer_id", "order_status"]])


def project_order_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_order_columns(_orders(spark, tables_dir))


PROJECT_ORDER_COLUMNS_SQL = f"""
SELECT {txt('order_id')} AS order_id, {txt('customer_id')} AS customer_id, {txt('order_status')} AS order_status
FROM shop_orders
"""


def order_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order id of the item table (orphans included): sums of price and freight and the
    number of distinct item ids."""
    return order_totals(typed_order_items(read_raw_table(spark, tables_dir, "order_items")))


ORDER_TOTALS_SQL = f"""
SELECT {txt('order_id')} AS order_id,
       {xsum(amt(txt('price')))} AS order_total,
       {xsum(amt(txt('freight_value')))} AS total_freight,
       COUNT(DISTINCT {txt('order_item_id')}) AS num_items
FROM shop_order_items WHERE {txt('order_id')} IS NOT NULL GROUP BY 1
"""


def activity_cutoff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest parsed purchase over all order rows and the cutoff 365 x 24 hours before it."""
    return activity_cutoff(typed_orders(_orders(spark, tables_dir)))


ACTIVITY_CUTOFF_SQL = f"""
SELECT MAX({ts(txt('order_purchase_timestamp'))}) AS latest_purchase,
       MAX({ts(txt('order_purchase_timestamp'))}) - INTERVAL 365 DAY AS cutoff
FROM shop_orders
"""


def value_counts_flags(orders: DataFrame) -> DataFrame:
    """Per presence flag (``order_approved``, ``order_shipped``, ``order_completed``) and value:
    ``n``, the order rows with that value. One aggregate counts all six cells."""
    flags = ["order_approved", "order_shipped", "order_completed"]
    flagged = typed_orders(orders).transform(with_presence_flags, ORDER_PRESENCE_FLAGS)
    wide = flagged.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    cells = []
    for f in flags:
        cells.append(F.struct(F.lit(f).alias("flag"), F.lit(True).alias("value"), F.col(f).alias("n")))
        cells.append(F.struct(F.lit(f).alias("flag"), F.lit(False).alias("value"), (F.col("rows") - F.col(f)).alias("n")))
    return wide.select(F.inline(F.array(*cells))).where(F.col("n") > 0).withColumn("n", F.col("n").cast("long"))


def value_counts_flags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_counts_flags(_orders(spark, tables_dir))


VALUE_COUNTS_FLAGS_SQL = f"""
WITH f AS (
  SELECT {ts(txt('order_approved_at'))} IS NOT NULL AS order_approved,
         {ts(txt('order_delivered_carrier_date'))} IS NOT NULL AS order_shipped,
         {ts(txt('order_delivered_customer_date'))} IS NOT NULL AS order_completed
  FROM shop_orders
)
SELECT 'order_approved' AS flag, order_approved AS value, COUNT(*) AS n FROM f GROUP BY 2
UNION ALL SELECT 'order_shipped', order_shipped, COUNT(*) FROM f GROUP BY 2
UNION ALL SELECT 'order_completed', order_completed, COUNT(*) FROM f GROUP BY 2
"""


def null_counts(orders: DataFrame) -> DataFrame:
    """Per order time column: ``missing_raw`` (null or missing-value token) and
    ``missing_parsed`` (null after parsing), in one aggregate."""
    wide = orders.agg(
        *[F.count_if(is_missing(c)).alias(f"r{i}") for i, c in enumerate(ORDER_TIME_COLUMNS)],
        *[F.count_if(parse_timestamp(c).isNull()).alias(f"p{i}") for i, c in enumerate(ORDER_TIME_COLUMNS)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"r{i}").cast("long").alias("missing_raw"),
            F.col(f"p{i}").cast("long").alias("missing_parsed"),
        )
        for i, c in enumerate(ORDER_TIME_COLUMNS)
    ]
    return wide.select(F.inline(F.array(*structs)))


def null_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(_orders(spark, tables_dir))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {missing(c)}) AS missing_raw, "
    f"COUNT(*) FILTER (WHERE {ts(txt(c))} IS NULL) AS missing_parsed FROM shop_orders"
    for c in ORDER_TIME_COLUMNS
)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Per normalised status (trimmed, lower-cased; null its own row): distinct ``orders`` and
    their ``share`` of all distinct orders (a scalar subquery, no global window)."""
    per_order = orders.select("order_id", normalise_status("order_status").alias("order_status")).dropDuplicates(["order_id"])
    total = per_order.agg(F.count(F.lit(1))).scalar()
    return (
        per_order.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("share", F.try_divide(F.col("orders"), total).cast("double"))
    )


def order_status_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_counts(_orders(spark, tables_dir))


ORDER_STATUS_COUNTS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, lower(trim({txt('order_status')})) AS s FROM shop_orders)
SELECT s AS order_status, COUNT(*) AS orders, COUNT(*) / (SELECT COUNT(*) FROM o) AS share
FROM o GROUP BY 1
"""


def order_fulfilment_funnel(orders: DataFrame) -> DataFrame:
    """Per purchase year (null when the purchase time does not parse): ``orders`` and how many
    have a parsed approval, carrier handover and customer delivery, plus deliveries without a
    carrier time."""
    o = distinct_orders(orders, "order_id", *ORDER_TIME_COLUMNS)
    delivered = F.col("order_delivered_customer_date").isNotNull()
    return o.groupBy(F.year("order_purchase_timestamp").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("shipped"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & F.col("order_delivered_carrier_date").isNull()).alias("delivered_without_carrier"),
    )


def order_fulfilment_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_fulfilment_funnel(_orders(spark, tables_dir))


_DISTINCT_TYPED_ORDERS = f"""
o AS (
  SELECT DISTINCT order_id, {txt('customer_id')} AS customer_id,
         lower(trim({txt('order_status')})) AS status,
         {ts(txt('order_purchase_timestamp'))} AS purchase,
         {ts(txt('order_approved_at'))} AS approved,
         {ts(txt('order_delivered_carrier_date'))} AS carrier,
         {ts(txt('order_delivered_customer_date'))} AS delivered,
         {ts(txt('order_estimated_delivery_date'))} AS estimated
  FROM shop_orders
)"""

ORDER_FULFILMENT_FUNNEL_SQL = f"""
WITH {_DISTINCT_TYPED_ORDERS}
SELECT CAST(year(purchase) AS INTEGER) AS year, COUNT(*) AS orders, COUNT(approved) AS approved,
       COUNT(carrier) AS shipped, COUNT(delivered) AS delivered,
       COUNT(*) FILTER (WHERE delivered IS NOT NULL AND carrier IS NULL) AS delivered_without_carrier
FROM o GROUP BY 1
"""


ANOMALY_RULES = [
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_approval", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("delivered_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
]


def order_time_anomalies(orders: DataFrame) -> DataFrame:
    """Per lifecycle rule: ``checked`` orders (both times parse) and ``violations`` (the first
    time strictly earlier than the second), over distinct orders, in one aggregate."""
    o = distinct_orders(orders, "order_id", *ORDER_TIME_COLUMNS)
    aggs = []
    for i, (_, first, second) in enumerate(ANOMALY_RULES):
        both = F.col(first).isNotNull() & F.col(second).isNotNull()
        aggs += [F.count_if(both).alias(f"c{i}"), F.count_if(both & (F.col(first) < F.col(second))).alias(f"v{i}")]
    wide = o.agg(*aggs)
    structs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(f"c{i}").cast("long").alias("checked"),
            F.col(f"v{i}").cast("long").alias("violations"),
        )
        for i, (rule, _, _) in enumerate(ANOMALY_RULES)
    ]
    return wide.select(F.inline(F.array(*structs)))


def order_time_anomalies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_time_anomalies(_orders(spark, tables_dir))


_SQL_TIME = {
    "order_purchase_timestamp": "purchase",
    "order_approved_at": "approved",
    "order_delivered_carrier_date": "carrier",
    "order_delivered_customer_date": "delivered",
}
ORDER_TIME_ANOMALIES_SQL = f"WITH {_DISTINCT_TYPED_ORDERS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, COUNT(*) FILTER (WHERE {_SQL_TIME[a]} IS NOT NULL AND {_SQL_TIME[b]} IS NOT NULL) AS checked, "
    f"COUNT(*) FILTER (WHERE {_SQL_TIME[a]} < {_SQL_TIME[b]}) AS violations FROM o"
    for rule, a, b in ANOMALY_RULES
)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per normalised status having any: ``orders_without_items``, the group's ``orders`` and
    the ``share``. Item order ids are reduced to distinct values before the join."""
    per_order = orders.select("order_id", normalise_status("order_status").alias("order_status")).dropDuplicates(["order_id"])
    with_items = items.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("has_items", F.lit(True))
    joined = per_order.join(with_items, "order_id", "left")
    grouped = joined.groupBy("order_status").agg(
        F.count_if(F.col("has_items").isNull()).alias("orders_without_items"),
        F.count(F.lit(1)).alias("orders"),
    )
    return grouped.where(F.col("orders_without_items") > 0).withColumn(
        "share", (F.col("orders_without_items") / F.col("orders")).cast("double")
    )


def orders_without_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return orders_without_items(raw.orders, raw.order_items)


ORDERS_WITHOUT_ITEMS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, lower(trim({txt('order_status')})) AS s FROM shop_orders),
i AS (SELECT DISTINCT order_id FROM shop_order_items WHERE order_id IS NOT NULL),
g AS (SELECT s, COUNT(*) FILTER (WHERE i.order_id IS NULL) AS w, COUNT(*) AS n
      FROM o LEFT JOIN i ON o.order_id = i.order_id GROUP BY 1)
SELECT s AS order_status, w AS orders_without_items, n AS orders, w / n AS share FROM g WHERE w > 0
"""


def _regional(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return distinct_orders(orders, "order_id", "customer_id", *ORDER_TIME_COLUMNS).join(region_of_account(customers), "customer_id", "inner")


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer region: ``delivered`` orders (with a delay), their ``mean_delay`` in floored
    days and the ``late_share`` delivered after the estimate."""
    o = _regional(orders, customers).transform(with_delivery_delay)
    grouped = o.groupBy("customer_state").agg(
        F.count("delayed_days").alias("delivered"),
        exact_mean(F.col("delayed_days")).alias("mean_delay"),
        F.count_if(F.col("delayed_days") > 0).alias("late"),
    )
    return grouped.select(
        "customer_state",
        "delivered",
        "mean_delay",
        F.try_divide(F.col("late"), F.when(F.col("delivered") > 0, F.col("delivered"))).cast("double").alias("late_share"),
    )


def delivery_delay_by_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return delivery_delay_by_state(raw.orders, raw.customers)


_REGION_CTE = f"""
r AS (
  SELECT {txt('customer_id')} AS customer_id, MAX(upper(trim({txt('customer_state')}))) AS customer_state
  FROM shop_customers WHERE {txt('customer_id')} IS NOT NULL GROUP BY 1 HAVING MAX(upper(trim({txt('customer_state')}))) IS NOT NULL
)"""

DELIVERY_DELAY_BY_STATE_SQL = f"""
WITH {_DISTINCT_TYPED_ORDERS}, {_REGION_CTE},
d AS (SELECT r.customer_state, {days_floor('estimated', 'delivered')} AS dd FROM o JOIN r ON o.customer_id = r.customer_id)
SELECT customer_state, COUNT(dd) AS delivered, {xmean('dd')} AS mean_delay,
       CAST(COUNT(*) FILTER (WHERE dd > 0) AS DOUBLE) / NULLIF(COUNT(dd), 0) AS late_share
FROM d GROUP BY 1
"""


def delivery_time_quartiles_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer region: ``orders`` with parsed purchase and delivery times, ``mean_days`` and
    exact interpolated quartiles of fractional days from purchase to delivery.

    Quartiles come from :func:`exact_quantiles`, which sorts each region across many tasks, so
    a region holding a large share of all orders is never gathered in one task."""
    o = _regional(orders, customers).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    seconds = elapsed_seconds("order_purchase_timestamp", "order_delivered_customer_date")
    o = o.select("customer_state", seconds.alias("s"), (seconds.cast("double") / 86400.0).alias("d"))
    stats = o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), exact_mean(F.col("s")).alias("mean_s"))
    quartiles = exact_quantiles(o, ["customer_state"], "d", [0.25, 0.5, 0.75])
    return stats.join(quartiles.select("customer_state", "q"), "customer_state").select(
        "customer_state",
        "orders",
        (F.col("mean_s") / 86400.0).alias("mean_days"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def delivery_time_quartiles_by_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return delivery_time_quartiles_by_state(raw.orders, raw.customers)


DELIVERY_TIME_QUARTILES_BY_STATE_SQL = f"""
WITH {_DISTINCT_TYPED_ORDERS}, {_REGION_CTE},
d AS (SELECT r.customer_state, date_diff('microsecond', purchase, delivered) / 86400000000.0 AS dd
      FROM o JOIN r ON o.customer_id = r.customer_id WHERE purchase IS NOT NULL AND delivered IS NOT NULL)
SELECT customer_state, COUNT(*) AS orders, AVG(dd) AS mean_days,
       quantile_cont(dd, 0.25) AS q25, quantile_cont(dd, 0.5) AS q50, quantile_cont(dd, 0.75) AS q75
FROM d GROUP BY 1
"""


def monthly_revenue(cleaned_orders: DataFrame) -> DataFrame:
    """Per purchase month (``YYYY-MM``) of distinct cleaned orders (or :func:`order_facts`):
    ``orders``, ``revenue``, ``freight`` and ``items``; orders without a parsed purchase time
    are left out."""
    o = cleaned_orders.where(F.col("order_purchase_timestamp").isNotNull()).dropDuplicates(["order_id"])
    return o.groupBy(month_text("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("order_total").alias("revenue"),
        exact_sum("total_freight").alias("freight"),
        F.sum("num_items").cast("long").alias("items"),
    )


def monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return monthly_revenue(order_facts(raw.orders, raw.order_items))


_ITEM_TOTALS_CTE = f"""
t AS (
  SELECT {txt('order_id')} AS order_id,
         COALESCE(SUM(TRY_CAST({amt(txt('price'))} AS DECIMAL(28,6))), 0) AS total,
         COALESCE(SUM(TRY_CAST({amt(txt('freight_value'))} AS DECIMAL(28,6))), 0) AS freight,
         COUNT(DISTINCT {txt('order_item_id')}) AS n
  FROM shop_order_items WHERE {txt('order_id')} IS NOT NULL GROUP BY 1
)"""

MONTHLY_REVENUE_SQL = f"""
WITH {_DISTINCT_TYPED_ORDERS}, {_ITEM_TOTALS_CTE}
SELECT strftime(purchase, '%Y-%m') AS month, COUNT(*) AS orders,
       CAST(COALESCE(SUM(total), 0) AS DOUBLE) AS revenue, CAST(COALESCE(SUM(freight), 0) AS DOUBLE) AS freight,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS items
FROM o LEFT JOIN t ON o.order_id = t.order_id
WHERE purchase IS NOT NULL GROUP BY 1
"""


def basket_size_distribution(cleaned_orders: DataFrame) -> DataFrame:
    """Per ``num_items`` (0 without items) of distinct cleaned orders: ``orders``, their
    ``share`` of all orders and ``mean_total`` order value."""
    o = cleaned_orders.dropDuplicates(["order_id"])
    total = o.agg(F.count(F.lit(1))).scalar()
    return o.groupBy("num_items").agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.count(F.lit(1)), total).cast("double").alias("share"),
        exact_mean(F.col("order_total")).alias("mean_total"),
    )


def basket_size_distribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return basket_size_distribution(order_facts(raw.orders, raw.order_items))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_DISTINCT_TYPED_ORDERS}, {_ITEM_TOTALS_CTE},
b AS (SELECT COALESCE(t.n, 0) AS num_items, COALESCE(t.total, 0) AS total FROM o LEFT JOIN t ON o.order_id = t.order_id)
SELECT CAST(num_items AS BIGINT) AS num_items, COUNT(*) AS orders, COUNT(*) / (SELECT COUNT(*) FROM b) AS share,
       CAST(SUM(total) AS DOUBLE) / COUNT(*) AS mean_total
FROM b GROUP BY 1
"""


def preview_orders(cleaned_orders: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned orders by purchase time (nulls last), then order id, ranked."""
    top = preview(
        cleaned_orders,
        n,
        [F.col("order_purchase_timestamp").asc_nulls_last(), F.col("order_id").asc()],
    )
    return top.select("rank", "order_id", "order_purchase_timestamp", "order_status", "order_total", "num_items")


def preview_orders_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first orders by purchase time. They are picked first, so only their items are added up."""
    raw = read_raw_tables(spark, tables_dir)
    first = preview(typed_orders(raw.orders), n, [F.col("order_purchase_timestamp").asc_nulls_last(), F.col("order_id").asc()], rank=None)
    items = typed_order_items(raw.order_items).join(first.select("order_id"), "order_id", "left_semi")
    totals = first.join(order_totals(items), "order_id", "left").fillna({"order_total": 0.0, "num_items": 0})
    return preview_orders(totals, n)


def column_info_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema and non-null counts of the cleaned orders table."""
    return column_info(_clean(read_raw_tables(spark, tables_dir)))


CLEAN_ORDERS_SQL = f"""
WITH {_ITEM_TOTALS_CTE},
p AS (SELECT {txt('customer_id')} AS customer_id, MAX({txt('customer_unique_id')}) AS uid
      FROM shop_customers WHERE {txt('customer_id')} IS NOT NULL GROUP BY 1),
o AS (
  SELECT order_id, {txt('customer_id')} AS customer_id, {txt('order_status')} AS order_status,
         {ts(txt('order_purchase_timestamp'))} AS order_purchase_timestamp,
         {ts(txt('order_approved_at'))} AS order_approved_at,
         {ts(txt('order_delivered_carrier_date'))} AS order_delivered_carrier_date,
         {ts(txt('order_delivered_customer_date'))} AS order_delivered_customer_date,
         {ts(txt('order_estimated_delivery_date'))} AS order_estimated_delivery_date
  FROM shop_orders
)
SELECT o.order_id, o.customer_id, o.order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       {days_floor('order_estimated_delivery_date', 'order_delivered_customer_date')} AS delayed_days,
       order_delivered_customer_date IS NOT NULL AS order_completed,
       order_delivered_carrier_date IS NOT NULL AS order_shipped,
       order_approved_at IS NOT NULL AS order_approved,
       CAST(COALESCE(t.total, 0) AS DOUBLE) AS order_total,
       CAST(COALESCE(t.freight, 0) AS DOUBLE) AS total_freight,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS num_items,
       p.uid AS customer_unique_id
FROM o LEFT JOIN t ON o.order_id = t.order_id LEFT JOIN p ON o.customer_id = p.customer_id
"""

COLUMN_INFO_SQL = f"""
WITH c AS ({CLEAN_ORDERS_SQL})
SELECT v.position, v.column_name, v.data_type, n.non_null_count FROM (VALUES
  (1, 'order_id', 'string'), (2, 'customer_id', 'string'), (3, 'order_status', 'string'),
  (4, 'order_purchase_timestamp', 'timestamp_ntz'), (5, 'order_approved_at', 'timestamp_ntz'),
  (6, 'order_delivered_carrier_date', 'timestamp_ntz'), (7, 'order_delivered_customer_date', 'timestamp_ntz'),
  (8, 'order_estimated_delivery_date', 'timestamp_ntz'), (9, 'delayed_days', 'bigint'),
  (10, 'order_completed', 'boolean'), (11, 'order_shipped', 'boolean'), (12, 'order_approved', 'boolean'),
  (13, 'order_total', 'double'), (14, 'total_freight', 'double'), (15, 'num_items', 'bigint'),
  (16, 'customer_unique_id', 'string')) AS v(position, column_name, data_type)
JOIN (
  SELECT unnest(['order_id','customer_id','order_status','order_purchase_timestamp','order_approved_at',
                 'order_delivered_carrier_date','order_delivered_customer_date','order_estimated_delivery_date',
                 'delayed_days','order_completed','order_shipped','order_approved','order_total','total_freight',
                 'num_items','customer_unique_id']) AS name,
         unnest([COUNT(order_id), COUNT(customer_id), COUNT(order_status), COUNT(order_purchase_timestamp),
                 COUNT(order_approved_at), COUNT(order_delivered_carrier_date), COUNT(order_delivered_customer_date),
                 COUNT(order_estimated_delivery_date), COUNT(delayed_days), COUNT(order_completed),
                 COUNT(order_shipped), COUNT(order_approved), COUNT(order_total), COUNT(total_freight),
                 COUNT(num_items), COUNT(customer_unique_id)]) AS non_null_count
  FROM c
) n ON n.name = v.column_name
"""

PREVIEW_ORDERS_SQL = f"""
WITH c AS ({CLEAN_ORDERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id) AS INTEGER) AS rank,
       order_id, order_purchase_timestamp, order_status, order_total, num_items
FROM c ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id LIMIT 10
"""


ORDERS_FACT_SQL = f"""
WITH c AS ({CLEAN_ORDERS_SQL}),
d AS (SELECT DISTINCT * FROM c),
{_REGION_CTE}
SELECT d.order_id, d.customer_id, d.customer_unique_id, r.customer_state, lower(trim(d.order_status)) AS order_status,
       d.order_purchase_timestamp, strftime(d.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       d.order_total, d.total_freight, d.num_items, d.delayed_days, d.order_completed
FROM d LEFT JOIN r ON d.customer_id = r.customer_id
"""
