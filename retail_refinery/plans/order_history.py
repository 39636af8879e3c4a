"""Questions about the past answered from the feed of order snapshots.

A snapshot holds from its ``exported_at`` until the order's next one. Histories are cut into
calendar days, with the last snapshot of each day carried over to the next, so an order with very
many snapshots or lines is many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_refinery.operators.differences import changed_values
from retail_refinery.plans.cleaning import clean_orders, typed_order_items
from retail_refinery.plans.duckdb_expr import ts, txt
from retail_refinery.plans.feed_reports import UPSERT_ORDERS_FROM_FEED_SQL, upsert_orders
from retail_refinery.plans.order_reports import CLEAN_ORDERS_SQL
from retail_refinery.plans.tables import distinct_orders
from retail_refinery.schemas import CLEAN_ORDER_SCHEMA, ORDER_COLUMNS, ORDER_TIME_COLUMNS
from retail_refinery.sources.raw import RawTables, read_order_feed, read_raw_table, read_raw_tables

#: What a snapshot says, in the order in which snapshots follow each other.
_STATE = ["exported_at", "export_id", "order_status"]


def line_status_at_deadline(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Every item line with a shipping deadline, if its order is in the feed, with the status the
    order had when the deadline passed and the time of that snapshot; both are null if all
    snapshots are later. Of snapshots of one time the one with the greatest number counts."""
    columns = ["order_id", "order_item_id", "seller_id", "shipping_limit_date"]
    lines = typed_order_items(items).select(*columns).where("order_id is not null and shipping_limit_date is not null")
    known = lines.join(feed.select("order_id").distinct(), "order_id", "left_semi")
    # In time order a snapshot comes before a deadline of the same moment.
    events = feed.select("order_id", F.col("exported_at").alias("time"), F.struct(*_STATE).alias("state"), F.lit(None).cast("struct<order_item_id:string,seller_id:string>").alias("line")).unionByName(
        known.select("order_id", F.col("shipping_limit_date").alias("time"), F.lit(None).cast("struct<exported_at:timestamp_ntz,export_id:long,order_status:string>").alias("state"), F.struct("order_item_id", "seller_id").alias("line"))
    ).withColumn("day", F.to_date("time"))
    of_day = Window.partitionBy("order_id", "day").orderBy("time", F.col("state").isNull(), "state").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("order_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("order_id", "day").agg(F.max("state").alias("last")).select("order_id", "day", F.max("last").over(earlier).alias("before"))
    return (
        events.withColumn("latest", F.last("state", ignorenulls=True).over(of_day))
        .where("line is not null")
        .join(days, ["order_id", "day"])
        .withColumn("held", F.coalesce("latest", "before"))
        .select("order_id", "line.*", F.col("time").alias("shipping_limit_date"), "held.order_status", "held.exported_at")
    )


def line_status_at_deadline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_status_at_deadline(read_raw_table(spark, tables_dir, "order_items"), read_order_feed(spark, tables_dir))


LINE_STATUS_AT_DEADLINE_SQL = f"""
WITH i AS (
  SELECT row_number() OVER () AS line, {txt('order_id')} AS order_id, {txt('order_item_id')} AS order_item_id,
         {txt('seller_id')} AS seller_id, {ts(txt('shipping_limit_date'))} AS shipping_limit_date
  FROM shop_order_items
)
SELECT i.order_id, order_item_id, seller_id, shipping_limit_date,
       arg_max(e.order_status, (e.exported_at, e.export_id)) FILTER (e.exported_at <= shipping_limit_date) AS order_status,
       max(e.exported_at) FILTER (e.exported_at <= shipping_limit_date) AS exported_at
FROM i JOIN shop_order_exports e ON i.order_id = e.order_id
WHERE shipping_limit_date IS NOT NULL GROUP BY line, 1, 2, 3, 4
"""


def daily_orders_by_status(feed: DataFrame) -> DataFrame:
    """Per day and status: the ``orders`` that stood in it at the day's end, for every day from
    the first snapshot to the last.

    Only the days on which an order changes its status are counted; adding these up over the days
    gives all others, so an order that rests for a year costs nothing."""
    days = Window.partitionBy("order_id").orderBy("day")
    ends = (
        feed.groupBy("order_id", F.to_date("exported_at").alias("day")).agg(F.max(F.struct(*_STATE)).alias("state"))
        .select("order_id", "day", "state.order_status", F.lag("state.order_status").over(days).alias("before"))
        .where(~F.col("order_status").eqNullSafe(F.col("before")))
    )
    moves = ends.select(
        "day", F.inline(F.array(F.struct("order_status", F.lit(1).alias("n")), F.struct(F.col("before").alias("order_status"), F.lit(-1).alias("n"))))
    ).where("order_status is not null")
    span = feed.agg(F.to_date(F.min("exported_at")).alias("first"), F.to_date(F.max("exported_at")).alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    # From here on there is one row per day and status.
    changes = moves.groupBy("day", "order_status").agg(F.sum("n").alias("n"))
    statuses = changes.agg(F.collect_set("order_status")).scalar()
    grid = calendar.withColumn("all", statuses).select("day", F.explode("all").alias("order_status"))
    so_far = Window.partitionBy("order_status").orderBy("day")
    return (
        grid.join(changes, ["day", "order_status"], "left")
        .select("day", "order_status", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("orders"))
        .where("orders > 0")
    )


def daily_orders_by_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_orders_by_status(read_order_feed(spark, tables_dir))


DAILY_ORDERS_BY_STATUS_SQL = """
WITH d AS (
  SELECT unnest(generate_series(min(exported_at)::DATE, max(exported_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM shop_order_exports
), s AS (
  SELECT day, order_id, arg_max(order_status, (exported_at, export_id)) AS order_status
  FROM d JOIN shop_order_exports ON exported_at < day + INTERVAL 1 DAY GROUP BY 1, 2
)
SELECT day, order_status, COUNT(*) AS orders FROM s GROUP BY 1, 2
"""


def merged_raw_orders(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Raw orders brought up to date by the feed, as text again."""
    return as_raw_orders(upsert_orders(distinct_orders(orders), feed))


def as_raw_orders(typed: DataFrame) -> DataFrame:
    return typed.select(*[F.col(c).cast("string").alias(c) for c in ORDER_COLUMNS])


def compare_order_runs(raw: RawTables, feed: DataFrame) -> DataFrame:
    """What cleaned orders would change in, value by value, if the feed were merged first."""
    runs = [clean_orders(orders, raw.order_items, raw.customers) for orders in (raw.orders, merged_raw_orders(raw.orders, feed))]
    return changed_values(*runs, "order_id")


def compare_order_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_order_runs(read_raw_tables(spark, tables_dir), read_order_feed(spark, tables_dir))


#: The merged orders as text, to put in the place of the orders export.
MERGED_ORDERS_SQL = (
    f"SELECT {', '.join(f'CAST({c} AS VARCHAR) AS {c}' if c in ORDER_TIME_COLUMNS else c for c in ORDER_COLUMNS)} FROM ({UPSERT_ORDERS_FROM_FEED_SQL})"
)
_VALUES = [f.name for f in CLEAN_ORDER_SCHEMA.fields if f.name != "order_id"]
COMPARE_ORDER_RUNS_SQL = f"""
WITH merged_orders AS ({MERGED_ORDERS_SQL}),
a AS (SELECT DISTINCT * FROM ({CLEAN_ORDERS_SQL})),
b AS (SELECT DISTINCT * FROM ({CLEAN_ORDERS_SQL.replace('shop_orders', 'merged_orders')}))
{' UNION ALL '.join(f"SELECT a.order_id, '{c}' AS column_name, 'changed' AS change, CAST(a.{c} AS VARCHAR) AS old_value, CAST(b.{c} AS VARCHAR) AS new_value FROM a JOIN b ON a.order_id = b.order_id WHERE a.{c} IS DISTINCT FROM b.{c}" for c in _VALUES)}
UNION ALL SELECT order_id, 'order_id', 'added', NULL, order_id FROM b WHERE order_id NOT IN (SELECT order_id FROM a)
UNION ALL SELECT order_id, 'order_id', 'removed', order_id, NULL FROM a WHERE order_id NOT IN (SELECT order_id FROM b)
"""
