"""Batch jobs over the change feed of order snapshots.

The feed is append-only and unordered in time: snapshots can arrive after newer ones, and
some are delivered twice with the same ``export_id``. An order's current state is its
snapshot with the greatest (``exported_at``, ``export_id``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_refinery.functions.text import normalise_status
from retail_refinery.operators.cleaning import coerce_timestamps, nullify_missing_text
from retail_refinery.operators.snapshots import latest_per_key, merge_latest, status_changes, status_transitions
from retail_refinery.plans.cleaning import typed_orders
from retail_refinery.plans.duckdb_expr import ts, txt
from retail_refinery.schemas import FEED_COLUMNS, ORDER_COLUMNS, ORDER_TIME_COLUMNS
from retail_refinery.sources.raw import read_order_feed, read_raw_table
from retail_refinery.sources.tables import PARQUET_CODEC, output_root

SNAPSHOT_ORDER = ["exported_at", "export_id"]


def latest_order_snapshot(feed: DataFrame) -> DataFrame:
    """One row per order id of the feed: its latest snapshot, columns unchanged, plus
    ``snapshots``, the number of distinct export ids of the order."""
    return latest_per_key(feed.select(*FEED_COLUMNS), "order_id", SNAPSHOT_ORDER, "export_id", "snapshots")


def latest_order_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_order_snapshot(read_order_feed(spark, tables_dir))


LATEST_ORDER_SNAPSHOT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, export_id DESC) AS rn,
         COUNT(DISTINCT export_id) OVER (PARTITION BY order_id) AS snapshots
  FROM shop_order_exports
)
SELECT export_id, exported_at, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, snapshots
FROM r WHERE rn = 1
"""


def order_status_transitions(feed: DataFrame) -> DataFrame:
    """Per (``from_status``, ``to_status``): ``transitions`` between consecutive snapshots of
    one order whose status text differs, and distinct ``orders`` having one."""
    return status_transitions(feed, "order_id", SNAPSHOT_ORDER, "order_status")


def order_status_transitions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_transitions(read_order_feed(spark, tables_dir))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT export_id, exported_at, order_id, order_status FROM shop_order_exports),
p AS (SELECT order_id, lag(order_status) OVER (PARTITION BY order_id ORDER BY exported_at, export_id) AS from_status,
             order_status AS to_status FROM d)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders
FROM p WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2
"""


def order_status_history(feed: DataFrame) -> DataFrame:
    """One row per period in which an order kept its status: ``period`` (1 for the first),
    ``valid_from``, ``valid_to`` (start of the next period, null for the current one), the distinct
    ``snapshots`` that showed it, and ``is_current``. Periods follow export times, not arrival."""
    order = Window.partitionBy("order_id").orderBy("position")
    following = F.lead("position").over(order)
    return status_changes(feed, "order_id", SNAPSHOT_ORDER, "order_status").select(
        "order_id",
        F.row_number().over(order).alias("period"),
        F.col("to_status").alias("order_status"),
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(order).alias("valid_to"),
        (F.coalesce(following, F.col("snapshots") + 1) - F.col("position")).alias("snapshots"),
        following.isNull().alias("is_current"),
    )


def order_status_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_history(read_order_feed(spark, tables_dir))


ORDER_STATUS_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT export_id, exported_at, order_id, order_status FROM shop_order_exports),
c AS (SELECT *, order_status IS DISTINCT FROM lag(order_status) OVER w OR row_number() OVER w = 1 AS starts
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY exported_at, export_id)),
p AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY order_id ORDER BY exported_at, export_id) AS period FROM c),
g AS (SELECT order_id, CAST(period AS INTEGER) AS period, MIN(order_status) AS order_status, MIN(exported_at) AS valid_from,
             COUNT(*) AS snapshots FROM p GROUP BY 1, 2)
SELECT order_id, period, order_status, valid_from, lead(valid_from) OVER w AS valid_to, snapshots,
       lead(period) OVER w IS NULL AS is_current
FROM g WINDOW w AS (PARTITION BY order_id ORDER BY period)
"""


def feed_status_drift(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Per (``export_status`` of the orders export, normalised; ``feed_status`` of the
    order's latest snapshot, as stored): distinct ``orders`` present in both."""
    exported = orders.select("order_id", normalise_status("order_status").alias("export_status")).dropDuplicates(["order_id"])
    latest = latest_per_key(feed.select("order_id", *SNAPSHOT_ORDER, "order_status"), "order_id", SNAPSHOT_ORDER)
    joined = exported.join(latest.select("order_id", F.col("order_status").alias("feed_status")), "order_id", "inner")
    return joined.groupBy("export_status", "feed_status").agg(F.count(F.lit(1)).alias("orders"))


def feed_status_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_status_drift(read_raw_table(spark, tables_dir, "orders"), read_order_feed(spark, tables_dir))


FEED_STATUS_DRIFT_SQL = f"""
WITH e AS (SELECT DISTINCT order_id, lower(trim({txt('order_status')})) AS export_status FROM shop_orders),
r AS (SELECT order_id, order_status,
             row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, export_id DESC) AS rn
      FROM shop_order_exports)
SELECT export_status, r.order_status AS feed_status, COUNT(DISTINCT e.order_id) AS orders
FROM e JOIN r ON e.order_id = r.order_id AND r.rn = 1 GROUP BY 1, 2
"""


UPSERT_COLUMNS = [*ORDER_COLUMNS, "last_exported_at"]
#: What the stored table keeps of an order: also which snapshot of that time it has.
STORED_COLUMNS = [*UPSERT_COLUMNS, "last_export_id"]


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed snapshots with missing text nulled and the five times parsed."""
    return (
        feed.select(*FEED_COLUMNS)
        .transform(nullify_missing_text, ORDER_COLUMNS)
        .transform(coerce_timestamps, ORDER_TIME_COLUMNS)
    )


def _as_stored(orders: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Orders with the columns of the stored table; those that no feed has touched lack a version."""
    missing = {"last_exported_at": "timestamp_ntz", "last_export_id": "long"}
    return orders.select(*ORDER_COLUMNS, *[F.col(c) if c in orders.columns else F.lit(None).cast(t).alias(c) for c, t in missing.items()], *kept)


def upsert_orders(stored: DataFrame, feed: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Merge feed snapshots into stored typed orders by ``order_id``.

    An order in the feed takes its latest snapshot, with ``last_exported_at`` and
    ``last_export_id``; other orders keep their stored row. Versions compare by both, so a late
    older snapshot never replaces a newer one and applying a feed twice changes nothing. Further
    columns of ``stored`` can be ``kept``: the feed doesn't change them, and new orders have none."""
    updates = typed_feed(feed).withColumnsRenamed({"exported_at": "last_exported_at", "export_id": "last_export_id"})
    version = F.when(F.col("last_exported_at").isNotNull(), F.struct("last_exported_at", "last_export_id"))
    merged = merge_latest(
        _as_stored(stored, kept).withColumn("version", version),
        updates.select(*STORED_COLUMNS).withColumn("version", version),
        "order_id",
        "version",
        kept,
    )
    return merged.select(*STORED_COLUMNS, *kept)


PARTITION_COLUMN = "purchase_month"


def _with_month(df: DataFrame) -> DataFrame:
    from retail_refinery.functions.time import month_text

    return df.withColumn(PARTITION_COLUMN, month_text("order_purchase_timestamp"))


def store_orders(stored: DataFrame, path: str) -> None:
    """Write typed orders (with ``last_exported_at``) partitioned by purchase month, replacing
    the whole table whatever the session's partition overwrite mode."""
    (
        _with_month(_as_stored(stored))
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", compression=PARQUET_CODEC)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_stored_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*UPSERT_COLUMNS)


def merged_months(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """All orders of the months that a feed changes, merged with it: months that hold an updated
    order, and those in which a new order has a snapshot.

    ``stored`` is the month-partitioned table. Its ids are moved once to find the months, and the
    orders of these months once to merge them."""
    places = stored.select("order_id", F.struct(PARTITION_COLUMN).alias("_place"))
    touched = (
        _with_month(typed_feed(feed))
        .select("order_id", PARTITION_COLUMN)
        .join(places, "order_id", "left")
        .select(_month_of_place().alias("_touched"))
        .distinct()
    )
    # There is one row per month, so the orders can stay where they are.
    current = stored.join(F.broadcast(touched), F.col(PARTITION_COLUMN).eqNullSafe(F.col("_touched")), "left_semi")
    merged = upsert_orders(current.withColumn("_place", F.struct(PARTITION_COLUMN)), feed, ["_place"])
    return _with_month(merged).withColumn(PARTITION_COLUMN, _month_of_place()).drop("_place")


def _month_of_place() -> F.Column:
    """The month an order is stored in, which can be null, or its purchase month if it is new."""
    known = F.col("_place").isNotNull() & F.col("order_id").isNotNull()
    return F.when(known, F.col("_place")[PARTITION_COLUMN]).otherwise(F.col(PARTITION_COLUMN))


def upsert_orders_in_place(spark: SparkSession, path: str, feed: DataFrame) -> None:
    """Merge a feed into the month-partitioned orders table at ``path``, rewriting only the
    month partitions that hold an updated order or receive a new one.

    A row stays in the partition it was first stored in (the purchase month at that time), so
    no row moves between partitions and every rewritten partition gets all its rows back. New
    snapshots mostly concern recent orders, so a merge touches a few recent months instead of
    the whole table. Spark stages the rewritten months and swaps them in when the job commits
    (dynamic partition overwrite). Folders are swapped one by one, so a query that runs at that
    moment can miss a month; let readers wait for the load."""
    merged = merged_months(spark.read.parquet(path), feed)
    # Rebalancing by month lets adaptive execution pack small months into few files and split
    # a large month over several tasks before the partitioned write.
    (
        merged.hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression=PARQUET_CODEC)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def upsert_orders_from_feed_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the typed orders export, then merge the whole change feed into it in place."""
    out_dir = out_dir or os.path.join(output_root(spark), "upsert_orders_from_feed")
    path = os.path.join(out_dir, "orders")
    store_orders(typed_orders(read_raw_table(spark, tables_dir, "orders")).dropDuplicates(["order_id"]), path)
    upsert_orders_in_place(spark, path, read_order_feed(spark, tables_dir))
    return read_stored_orders(spark, path)


UPSERT_ORDERS_FROM_FEED_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, export_id DESC) AS rn
  FROM shop_order_exports
),
f AS (
  SELECT order_id, {txt('customer_id')} AS customer_id, {txt('order_status')} AS order_status,
         {ts(txt('order_purchase_timestamp'))} AS order_purchase_timestamp, {ts(txt('order_approved_at'))} AS order_approved_at,
         {ts(txt('order_delivered_carrier_date'))} AS order_delivered_carrier_date,
         {ts(txt('order_delivered_customer_date'))} AS order_delivered_customer_date,
         {ts(txt('order_estimated_delivery_date'))} AS order_estimated_delivery_date,
         exported_at AS last_exported_at
  FROM l WHERE rn = 1
),
o AS (
  SELECT DISTINCT order_id, {txt('customer_id')} AS customer_id, {txt('order_status')} AS order_status,
         {ts(txt('order_purchase_timestamp'))} AS order_purchase_timestamp, {ts(txt('order_approved_at'))} AS order_approved_at,
         {ts(txt('order_delivered_carrier_date'))} AS order_delivered_carrier_date,
         {ts(txt('order_delivered_customer_date'))} AS order_delivered_customer_date,
         {ts(txt('order_estimated_delivery_date'))} AS order_estimated_delivery_date,
         CAST(NULL AS TIMESTAMP) AS last_exported_at
  FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM f)
)
SELECT * FROM f UNION ALL SELECT * FROM o
"""
