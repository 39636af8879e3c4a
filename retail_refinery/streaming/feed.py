"""Streaming jobs over the order snapshot feed.

``current_orders`` keeps a cleaned table of every order's latest state. Each batch writes the
latest snapshot of its orders; readers take the greatest (``exported_at``, ``export_id``) over
all batches, so late older snapshots and redelivered copies never win.

``status_counts_hourly`` counts distinct snapshots per hour of export time and status. Each batch
writes the ids it saw, so copies count once and a snapshot counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from retail_refinery.operators.cleaning import coerce_timestamps, nullify_missing_text
from retail_refinery.operators.features import ORDER_PRESENCE_FLAGS, with_delivery_delay, with_presence_flags
from retail_refinery.functions.time import hour_start
from retail_refinery.operators.snapshots import latest_per_key
from retail_refinery.schemas import FEED_COLUMNS, ORDER_COLUMNS, ORDER_TIME_COLUMNS
from retail_refinery.streaming.changelog import append_available, compact, read_log

FEED_SCHEMA = StructType(
    [StructField("export_id", LongType(), True), StructField("exported_at", TimestampNTZType(), True)]
    + [StructField(c, StringType(), True) for c in ORDER_COLUMNS]
)

# Files taken per micro-batch: bounds each batch while letting a backlog drain in few batches.
FILES_PER_TRIGGER = 100

CURRENT_ORDER_COLUMNS = [
    *ORDER_COLUMNS,
    "delayed_days",
    "order_completed",
    "order_shipped",
    "order_approved",
    "exported_at",
]


def read_feed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed folder as a stream of Parquet snapshot files, in arrival order."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(source_dir)


def clean_snapshot(snapshots: DataFrame) -> DataFrame:
    """Cleaned order columns of snapshots: text nulled, times parsed, delay and flags added."""
    return (
        snapshots.select(*FEED_COLUMNS)
        .transform(nullify_missing_text, ORDER_COLUMNS)
        .transform(coerce_timestamps, ORDER_TIME_COLUMNS)
        .transform(with_delivery_delay)
        .transform(with_presence_flags, ORDER_PRESENCE_FLAGS)
    )


def latest_state(snapshots: DataFrame) -> DataFrame:
    """Per order id, the cleaned snapshot with the greatest (``exported_at``, ``export_id``)."""
    return latest_per_key(snapshots.select("export_id", *CURRENT_ORDER_COLUMNS), "order_id", ["exported_at", "export_id"])


def run_current_orders(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Take in all feed files available now and stop."""
    stream = read_feed_stream(spark, source_dir)
    append_available(stream, table_dir, checkpoint_dir, lambda batch: latest_state(clean_snapshot(batch)))


def compact_current_orders(spark: SparkSession, table_dir: str) -> None:
    compact(spark, table_dir, latest_state)


def read_current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-orders table: one row per order, its latest cleaned snapshot."""
    return latest_state(read_log(spark, table_dir)).select(*CURRENT_ORDER_COLUMNS)


def hourly_snapshots(snapshots: DataFrame) -> DataFrame:
    """The distinct snapshots with the hour of their export time."""
    return snapshots.select(hour_start("exported_at").alias("window_start"), "order_status", "export_id").distinct()


def run_status_counts_hourly(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Take in all feed files available now and stop."""
    append_available(read_feed_stream(spark, source_dir), table_dir, checkpoint_dir, hourly_snapshots)


def compact_status_counts_hourly(spark: SparkSession, table_dir: str) -> None:
    compact(spark, table_dir, lambda log: log.select("window_start", "order_status", "export_id").distinct())


def read_status_counts_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct ``snapshots`` per ``window_start`` and status text."""
    return read_log(spark, table_dir).groupBy("window_start", "order_status").agg(F.count_distinct("export_id").alias("snapshots"))
