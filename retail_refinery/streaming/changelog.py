"""An exactly-once, merge-on-read table for streaming results without a table format.

Each micro-batch writes its rows to its own folder ``batch_id=<n>`` under the table folder,
replacing that folder if the batch is replayed after a failure, so a restart never duplicates
or loses rows. The rows are results of the batch alone, so no stream keeps any state, however
long it runs; a reader merges them (adds sums up, takes the latest snapshot).

:func:`compact` merges finished batches into one folder beside the table. Readers then take
that folder and the later batches. Old batch folders are no longer read, and can be removed by
whatever expires files in the storage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_writer(table_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes each micro-batch to ``table_dir/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(os.path.join(table_dir, f"{BATCH_COLUMN}={batch_id}"))

    return write


def _compacted(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """The last batch in the newest compacted folder, and that folder."""
    try:
        done = spark.read.schema("upto int, folder string").parquet(f"{table_dir}_compactions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = done.orderBy(F.desc("upto")).first()
    return None if newest is None else (newest["upto"], newest["folder"])


def read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row of the log with its ``batch_id``; compacted rows have that of their last batch."""
    log = spark.read.option("basePath", table_dir).parquet(table_dir)
    compacted = _compacted(spark, table_dir)
    if compacted is None:
        return log
    upto, folder = compacted
    return log.where(F.col(BATCH_COLUMN) > upto).unionByName(spark.read.parquet(folder).withColumn(BATCH_COLUMN, F.lit(upto)))


def compact(spark: SparkSession, table_dir: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge all batches but the newest, which may still be written, into one folder.

    ``merge`` takes log rows and returns fewer rows of the same columns (without ``batch_id``)
    that readers merge to the same result. The new folder counts once it is complete."""
    newest = read_log(spark, table_dir).agg(F.max(BATCH_COLUMN)).first()[0]
    before = _compacted(spark, table_dir)
    if newest is None or newest - 1 <= (-1 if before is None else before[0]):
        return
    folder = f"{table_dir}_compacted/{uuid.uuid4().hex}"
    rows = read_log(spark, table_dir).where(F.col(BATCH_COLUMN) < newest)
    merge(rows).drop(BATCH_COLUMN).write.parquet(folder)
    spark.createDataFrame([(newest - 1, folder)], "upto int, folder string").write.mode("append").parquet(f"{table_dir}_compactions")


def run_available(query_builder: Callable[[], object]) -> None:
    """Start a query built with ``trigger(availableNow=True)``, wait until it has processed
    everything available, and surface any failure."""
    query = query_builder()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_available(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Write ``transform`` of every micro-batch that is available now to the log, and stop. A
    later run with the same checkpoint goes on where this one stopped."""
    run_available(
        lambda: stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(table_dir, transform))
        .trigger(availableNow=True)
        .start()
    )
