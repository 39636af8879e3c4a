"""Render logged conversations as training texts, each conversation once and at its longest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_refinery.llm.storage import checkpointed

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation: ``conv_id``, ``n_turns`` and ``text``.

    Logs often hold a conversation again after every turn. Each turn gets a hash of all turns up
    to it; a conversation whose last such hash is an inner one of another is a snapshot of the
    longer one and is left out. Of equal conversations the smallest conv_id stays.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows count once. A
    null role is rendered as ``unknown``, a null text as an empty one, and turn marks inside a
    text are broken up so that it can't end its turn. Rows without conv_id are left out.
    """
    chats = (
        turns.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    )
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = (
        chats.select("conv_id", F.size("turns").alias("n_turns"), F.posexplode("turns").alias("place", "said"))
        .select("conv_id", "n_turns", "place", F.xxhash64("place", _marked("said.role"), _marked("said.text")).alias("hash"))
        .select("conv_id", "n_turns", (F.col("place") + 1).alias("length"), F.bit_xor("hash").over(upto).alias("prefix"))
        .transform(checkpointed)
    )
    inner = prefixes.where("length < n_turns").select("length", "prefix").distinct()
    whole = prefixes.where("length = n_turns").groupBy("length", "prefix").agg(F.min("conv_id").alias("conv_id"))
    maximal = whole.join(inner, ["length", "prefix"], "left_anti").select("conv_id")
    breaker = OPEN[:2] + " "
    said = lambda t: F.concat(
        F.lit(OPEN), F.coalesce(t.role, F.lit("unknown")), F.lit("\n"),
        F.replace(F.coalesce(t.text, F.lit("")), F.lit(OPEN[:2]), F.lit(breaker)), F.lit(CLOSE + "\n"),
    )
    return chats.join(maximal, "conv_id").select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", said), "").alias("text")
    )


def _marked(name: str):
    """A value that tells null from every text, for hashing."""
    return F.concat(F.when(F.col(name).isNull(), "0").otherwise("1"), F.coalesce(F.col(name), F.lit("")))


def formatted_conversations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All maximal conversations of the conversations table as training texts."""
    return format_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
