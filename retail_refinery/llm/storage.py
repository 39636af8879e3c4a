"""Checkpoints in the folder that the cluster shares."""

from __future__ import annotations

import gc
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's ``spark.checkpoint.dir``, so that later
    steps read it and a lost executor doesn't set them back. Spark removes it when it is no
    longer used. A local session without that setting gets a temporary folder.

    Python collects garbage before: a DataFrame that was used is part of a reference cycle, so the
    plans behind earlier checkpoints, and the files of their shuffles, would stay until then."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="run-"))
    gc.collect()
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Delete the files of shuffles that nothing refers to any more, so those behind all checkpoints
    but the last. Spark does so when its driver collects garbage, which can be long after a large
    result was written. It hears within a second what Python has collected."""
    for _ in range(2):  # some plans are only let go by the first collection
        spark.sparkContext._jvm.java.lang.System.gc()
        time.sleep(0.2)
