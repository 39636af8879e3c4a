"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_refinery.llm.storage import checkpointed

#: Vectors that are compared with as many others at once.
BLOCK = 2048
#: Blocks of vectors that meet a block of queries in one task on average.
LANE = 4
#: Parts that the components are dealt into, each with its own score list.
PARTS = 4


def _blocks(vectors: DataFrame, block: str) -> DataFrame:
    """Vectors packed into blocks of about ``BLOCK`` rows."""
    number = vectors.count() // BLOCK + 1
    return (
        vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(block))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    )


def _unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix of a block; shorter vectors are filled with zeros."""
    vectors = rows.values.field("vector")
    length = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    matrix = np.zeros((len(length), int(length.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < length[:, None]] = flat
    return rows.values.field("vec_id").to_numpy(), matrix


def part_scores(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products by part of the components: one matrix (query, other) for each part."""
    width = max(queries.shape[1], others.shape[1])
    q, o = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, others))
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(o).max(initial=0)) * max(width, 1)
    if largest < 1 << 53:  # whole numbers that floating point holds exactly
        q, o = q.astype(float), o.astype(float)
    return np.stack([q[:, p::PARTS] @ o[:, p::PARTS].T for p in range(PARTS)])


def _cutoffs(k: int):
    """First phase: the best of each part's score list, and from their whole scores a cutoff
    that ``k`` vectors of the block reach."""

    def cutoffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                query_ids, queries = _unpack(batch.column("queries")[i])
                ids, others = _unpack(batch.column("rows")[i])
                scores = part_scores(queries, others)
                whole = scores.sum(axis=0)
                own = query_ids[:, None] == ids[None, :]
                listed = np.zeros(whole.shape, bool)
                n = min(k + 1, len(ids))
                for part in scores:
                    np.put_along_axis(listed, np.argpartition(-part, n - 1, axis=1)[:, :n], True, axis=1)
                listed &= ~own
                enough = listed.sum(axis=1) >= k
                if enough.any():
                    rows = np.where(listed, whole, -(1 << 62))[enough]
                    reached = -np.partition(-rows, k - 1, axis=1)[:, k - 1]
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[enough]), pa.array(reached.astype(np.int64))], ["query_id", "cutoff"])

    return cutoffs


def _resolve(k: int):
    """Second and third phase: a vector whose whole score reaches the cutoff reaches its share of
    it in one part at least. Those entries are collected and their whole scores resolved."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                query_ids, queries = _unpack(batch.column("queries")[i])
                ids, others = _unpack(batch.column("rows")[i])
                known = dict(batch.column("cutoffs")[i].as_py() or [])
                cutoff = np.array([known.get(q, -(1 << 62)) for q in query_ids.tolist()])[:, None]
                scores = part_scores(queries, others)
                enough = (PARTS * scores >= cutoff).any(axis=0) & (query_ids[:, None] != ids[None, :])
                row, column = np.nonzero(enough)
                whole = scores[:, row, column].sum(axis=0).astype(np.int64)
                good = whole >= cutoff[row, 0]
                row, column, whole = row[good], column[good], whole[good]
                order = np.lexsort((ids[column], -whole, row))
                row, column, whole = row[order], column[order], whole[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = place < k  # no more of one block can be among the best of all
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row[best]]), pa.array(ids[column[best]]), pa.array(whole[best])], ["query_id", "vec_id", "score"]
                )

    return resolve


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every query vector with all other vectors, ties to the
    smaller vec_id: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Components x count as the whole number floor(scale * x). ``is_query`` is a condition on the
    columns ``vec_id`` and ``embedding``. Vectors that are null or hold a null or non-finite
    component take no part; shorter vectors count as filled with zeros; of rows with the same
    vec_id the least vector counts. Scores must fit a long. Blocks of queries meet blocks of
    vectors, so no task holds more than two blocks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
        .select("vec_id", "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    )
    queries = _blocks(rows.where(is_query), "query_block").withColumnRenamed("rows", "queries").transform(checkpointed)
    others = _blocks(rows, "block").transform(checkpointed)
    n_queries, n_lanes = queries.agg(F.coalesce(F.max("query_block"), F.lit(0))).first()[0] + 1, others.count() // LANE + 1
    # Every block of vectors meets every block of queries; lanes spread these pairs over tasks.
    lanes = F.sequence(F.lit(0), F.lit(n_lanes - 1))
    dealt = others.select("rows", F.pmod("block", F.lit(n_lanes)).cast("int").alias("lane"), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("query_block"))
    cutoffs = (
        dealt.join(queries.withColumn("lane", F.explode(lanes)), ["query_block", "lane"]).select("queries", "rows")
        .mapInArrow(_cutoffs(k), "query_id long, cutoff long")
        .groupBy("query_id").agg(F.max("cutoff").alias("cutoff"))
    )
    known = (
        queries.select("query_block", F.explode("queries.vec_id").alias("query_id"))
        .join(cutoffs, "query_id")
        .groupBy("query_block").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "cutoff"))).alias("cutoffs"))
    )
    found = (
        dealt.join(queries.join(known, "query_block", "left").withColumn("lane", F.explode(lanes)), ["query_block", "lane"])
        .select("queries", "cutoffs", "rows")
        .mapInArrow(_resolve(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of the embeddings table."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
