"""Where cleaned tables live, and how they are written and read back.

Outputs go to a shared folder that every executor can reach. It is taken, in order, from an
explicit argument, the session setting ``spark.retail_refinery.output_dir``, or a
``retail_refinery`` folder under the session's ``spark.checkpoint.dir``. Without any of them
there is no output folder: a default could be local to one machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "spark.retail_refinery.output_dir"

#: Ids are random text, which only a codec with entropy coding makes smaller.
PARQUET_CODEC = "zstd"


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """The folder cleaned tables are written under."""
    if output_dir:
        return output_dir
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return os.path.join(shared, "retail_refinery")
    raise ValueError(
        f"No output folder: pass one, or set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir "
        "to a folder shared by the cluster"
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing earlier output. Retried tasks don't double rows.
    The earlier table is deleted first, so a job that fails while writing leaves none."""
    options = {"compression": PARQUET_CODEC} if fmt == "parquet" else {}
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    return spark.read.format(fmt).load(path)
