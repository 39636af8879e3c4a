"""Raw export tables stored as Parquet, one file or folder per table.

Raw columns are bound by name and read as text: the cleaning jobs own all type decisions, so
a reader never guesses a type (and never turns a zip code ``01310`` into the number 1310).
Only the columns a job selects are read, since Parquet scans prune the rest.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.schemas import FEED_COLUMNS, ORDER_FEED_TABLE, RAW_COLUMNS, RAW_TABLE_NAMES
from retail_refinery.sources.csv import read_csv


def _table_path(tables_dir: str, table: str) -> str:
    parquet = os.path.join(tables_dir, f"{table}.parquet")
    return parquet if os.path.exists(parquet) or "://" in tables_dir else os.path.join(tables_dir, table)


def read_raw_table(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """One raw table (``customers``, ``orders``, ``order_items`` or ``products``) with its
    declared columns, by name, as text."""
    df = spark.read.parquet(_table_path(tables_dir, RAW_TABLE_NAMES[entity]))
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[entity]])


@dataclass(frozen=True)
class RawTables:
    """The four raw exports the cleaning jobs start from."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    products: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "orders": self.orders,
            "order_items": self.order_items,
            "products": self.products,
        }


def read_raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """All four raw exports of one folder."""
    return RawTables(**{e: read_raw_table(spark, tables_dir, e) for e in RAW_TABLE_NAMES})


def read_raw_csv(spark: SparkSession, source_dir: str) -> RawTables:
    """All four raw exports as CSV: per table a file ``<table>.csv`` or a folder ``<table>`` of
    files, each with a header line that names its columns in any order."""
    return RawTables(
        **{e: read_csv(spark, f"{source_dir}/{{{t},{t}.csv}}", columns=RAW_COLUMNS[e]) for e, t in RAW_TABLE_NAMES.items()}
    )


def read_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed of order snapshots: ``export_id`` and ``exported_at`` typed, the eight
    order columns as text."""
    df = spark.read.parquet(_table_path(tables_dir, ORDER_FEED_TABLE))
    return df.select(
        F.col("export_id").cast("long").alias("export_id"),
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
        *[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS[2:]],
    )
