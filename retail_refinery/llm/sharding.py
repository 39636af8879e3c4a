"""Balanced shards of documents in which equal texts stay together."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_refinery.llm.storage import checkpointed

#: Rows that one task puts in order on average.
ROWS_PER_TASK = 10_000


def longest_first(sizes: Iterable[tuple[int, int]], shards: int) -> dict[int, list[int]]:
    """Schedule groups, the largest first, each to the least loaded shard (the first of several).

    ``sizes`` has each size once, with the number of groups that have it. Returns for each size
    how many of its groups each shard gets. Many groups of one size are dealt in one step: all
    shards are filled up to the highest level that their number allows, as one by one they would be."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, left in sorted(sizes, reverse=True):
        taken = [0] * shards
        if left > shards:
            below = lambda level, size=size: sum(max(0, -(-(level - load) // size)) for load, _ in heap)
            lowest = heap[0][0]
            level = lowest + bisect_right(range(lowest, lowest + (left // shards + 2) * size), left, key=below) - 1
            for i, (load, shard) in enumerate(heap):
                taken[shard] = max(0, -(-(level - load) // size))
                heap[i] = (load + taken[shard] * size, shard)
            left -= sum(taken)
            heapq.heapify(heap)
        for _ in range(left):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            taken[shard] += 1
        placed[size] = taken
    return placed


def _numbered(df: DataFrame, within: str, order: list[str], chunks: int) -> DataFrame:
    """Add ``place``, a gapless number from 0 among the rows with the same ``within``. Rows are put
    in order within chunks, so that one value can have any number of them."""
    rows = df.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    earlier = Window.partitionBy(within).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(within, "chunk").count().select(within, "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(within, "chunk").orderBy(*order))
    return rows.withColumn("number", place).join(starts, [within, "chunk"]).withColumn("place", F.col("start") + F.col("number") - 1).drop("chunk", "number", "start")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put documents into ``shards`` shards of near equal bytes, equal texts into the same one.

    A document's ``size`` is its UTF-8 bytes plus 16 for its entry. Groups of equal texts are
    scheduled from the largest to the smallest, each to the least loaded shard. The driver gets
    only the number of groups of each size in bytes; groups of one size then take their shards in
    the order of a hash. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, a
    gapless number from 0 within the shard. Null texts are one group of no bytes; a group larger
    than an even shard fills one and leaves the others even. Rows without doc_id are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("content"),
    ).transform(checkpointed)
    chunks = sized.count() // ROWS_PER_TASK + 1
    # A text that fills a large part of the table is split into parts, which all learn its shard.
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    parts = sized.groupBy("content", "part").agg(F.sum("size").alias("bytes")).transform(checkpointed)
    groups = parts.groupBy("content").agg(F.sum("bytes").alias("bytes")).transform(checkpointed)
    placed = longest_first(((r.bytes, r.groups) for r in groups.groupBy("bytes").agg(F.count("*").alias("groups")).toLocalIterator()), shards)
    taken = docs.sparkSession.createDataFrame(list(placed.items()), "bytes long, taken array<long>")
    # Groups of one size go to the first shard until it has its number, then to the next.
    full = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda n: F.aggregate(F.slice("taken", 1, n), F.lit(0).cast("long"), lambda a, b: a + b))
    shard = F.size(F.filter("full", lambda upto: upto <= F.col("place"))).alias("shard")
    scheduled = _numbered(groups, "bytes", ["content"], chunks).join(taken.select("bytes", full.alias("full")), "bytes").select("content", shard)
    known = parts.select("content", "part").join(scheduled, "content")
    assigned = sized.join(known, ["content", "part"]).select("doc_id", "size", "text_crc32", "shard").transform(checkpointed)
    return _numbered(assigned, "shard", ["doc_id", "text_crc32", "size"], chunks).select("doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))


def document_shards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards balanced by bytes."""
    sharded = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), 40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
