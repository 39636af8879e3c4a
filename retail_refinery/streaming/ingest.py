"""Streaming ingestion of raw order CSV files dropped into a folder.

The stream watches the folder for new files (Spark's checkpointed file source remembers which
files were taken), and each micro-batch reads exactly its new files with the batch CSV reader,
so columns bind by header name, quoted line breaks survive and missing tokens become null.
The rows are appended to the raw orders table as one folder per batch, replaced if a batch
is replayed: every line lands exactly once across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from retail_refinery.schemas import ORDER_COLUMNS
from retail_refinery.sources.csv import literal_path, read_csv
from retail_refinery.streaming.changelog import BATCH_COLUMN, read_log, run_available


BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)


def _ingest_batch(table_dir: str):
    def write(files: DataFrame, batch_id: int) -> None:
        # The batch holds file paths only (metadata, bounded by maxFilesPerTrigger).
        paths = [literal_path(r["path"]) for r in files.select("path").collect()]
        if not paths:
            return
        rows = read_csv(files.sparkSession, paths, columns=ORDER_COLUMNS)
        rows.write.mode("overwrite").parquet(os.path.join(table_dir, f"{BATCH_COLUMN}={batch_id}"))

    return write


def start_order_file_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Start ingesting ``*.csv`` files of ``source_dir``: with ``every`` (e.g. ``"1 second"``)
    the stream keeps watching the folder until stopped; without it, it takes the files present
    now and stops."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(source_dir)
        .select("path")
    )
    writer = files.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_ingest_batch(table_dir))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_order_file_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Ingest every file present now and stop."""
    run_available(lambda: start_order_file_ingest(spark, source_dir, table_dir, checkpoint_dir))


def read_ingested_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw orders appended so far, all text, in the declared column order."""
    return read_log(spark, table_dir).select(*ORDER_COLUMNS)
