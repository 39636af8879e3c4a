"""Streaming roll-ups of item lines: per-order totals and per-seller sales.

A sum can be added up over batches, but a distinct count can't. Every batch therefore writes its
sums one level finer, per (order, item id) and per (seller, order); readers add the sums up and
count the distinct finer keys, which equals the batch reports over the whole item table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.functions.money import merged_parts, merged_sum, partial_sum
from retail_refinery.plans.cleaning import typed_order_items
from retail_refinery.schemas import ITEM_COLUMNS, RAW_SCHEMAS
from retail_refinery.streaming.changelog import append_available, compact, read_log

# Files taken per micro-batch: bounds each batch while letting a backlog drain in few batches.
FILES_PER_TRIGGER = 100

ORDER_KEYS = ["order_id", "order_item_id"]
SELLER_KEYS = ["seller_id", "order_id"]


def read_item_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw item files (Parquet, all text) as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMAS["order_items"]).option("maxFilesPerTrigger", FILES_PER_TRIGGER)
    return reader.parquet(source_dir).select(*ITEM_COLUMNS)


def item_sums(items: DataFrame, keys: list[str]) -> DataFrame:
    """Lines and partial sums per ``keys`` of raw items that have the first key."""
    return (
        typed_order_items(items)
        .where(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            partial_sum("price").alias("price"),
            partial_sum("freight_value").alias("freight"),
        )
    )


def merge_item_sums(log: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of several batches as those of one."""
    return log.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), merged_parts("price").alias("price"), merged_parts("freight").alias("freight")
    )


def run_order_totals_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Take in all item files available now and stop."""
    append_available(read_item_stream(spark, source_dir), table_dir, checkpoint_dir, lambda batch: item_sums(batch, ORDER_KEYS))


def compact_order_totals(spark: SparkSession, table_dir: str) -> None:
    compact(spark, table_dir, lambda log: merge_item_sums(log, ORDER_KEYS))


def read_order_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per order: ``order_total``, ``total_freight`` and ``num_items`` (distinct item ids)."""
    return read_log(spark, table_dir).groupBy("order_id").agg(
        merged_sum("price").alias("order_total"),
        merged_sum("freight").alias("total_freight"),
        F.count_distinct("order_item_id").alias("num_items"),
    )


def run_seller_sales_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Take in all item files available now and stop."""
    append_available(read_item_stream(spark, source_dir), table_dir, checkpoint_dir, lambda batch: item_sums(batch, SELLER_KEYS))


def compact_seller_sales(spark: SparkSession, table_dir: str) -> None:
    compact(spark, table_dir, lambda log: merge_item_sums(log, SELLER_KEYS))


def read_seller_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per seller: ``lines``, distinct ``orders``, ``revenue`` and ``freight``."""
    return read_log(spark, table_dir).groupBy("seller_id").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        merged_sum("price").alias("revenue"),
        merged_sum("freight").alias("freight"),
    )
