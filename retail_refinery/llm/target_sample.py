"""Draw documents that look like a target corpus, by importance resampling over hashed phrases.

Every run of one to three words falls into one of 10,000 buckets. A bucket's gain says how much
more often the target has it than the documents do, and a document weighs the sum of gains over
its runs. That sum is computed bit by bit: the counts of a document become planes of one bit per
bucket, these are cut with the planes of the gains, and the bits left over are counted and
multiplied by their power of two. Whole numbers throughout, so a weight is exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_refinery.llm.hashing import NOT_ALPHANUMERIC, pieces, text_buffer, words
from retail_refinery.llm.storage import checkpointed

BUCKETS, LONGEST = 10_000, 3
#: 64-bit words of a plane.
PLANE = -(-BUCKETS // 64)
#: Words from this many bytes on are hashed one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """What one more byte does to a CRC-32 (polynomial 0xEDB88320)."""
    rest = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rest = np.where(rest & 1, (rest >> np.uint32(1)) ^ np.uint32(0xEDB88320), rest >> np.uint32(1))
    return rest


_CRC = _crc_table()


def _feed(crc: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return _CRC[(crc ^ byte) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))


def crc_after(crc: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes from ``start`` to ``end`` of ``text`` too, for all words at once."""
    crc, size = crc.copy(), end - start
    for i in np.flatnonzero(size > LONG_WORD).tolist():
        crc[i] = zlib.crc32(text[start[i] : end[i]], int(~crc[i])) ^ 0xFFFFFFFF
    left, at = np.flatnonzero(size <= LONG_WORD), 0
    while len(left):
        left = left[size[left] > at]
        crc[left] = _feed(crc[left], text[start[left] + at])
        at += 1
    return crc


def phrase_buckets(text: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray, counted: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of one to three words that starts with one of the first
    ``counted`` words and stays within its row."""
    rows, buckets = [], []
    first = np.arange(counted)
    crc = np.full(counted, 0xFFFFFFFF, np.uint32)
    for more in range(LONGEST):
        if more:
            first_stays = (first + more < len(row)) & (row[np.minimum(first + more, len(row) - 1)] == row[first])
            first, crc = first[first_stays], _feed(crc[first_stays], np.uint32(0x20))
        crc = crc_after(crc, text, start[first + more], end[first + more])
        rows.append(row[first])
        buckets.append((~crc % np.uint32(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


def hashed_phrases(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the words, and rows and buckets of the runs of words, of each piece of a text column."""
    raw, bounds = text_buffer(column)
    for a, edges, after in pieces(raw, bounds, NOT_ALPHANUMERIC, LONGEST):
        _, start, end, first = words(raw, edges, NOT_ALPHANUMERIC)
        row = a + np.repeat(np.arange(len(edges) - 1), np.diff(first))
        low, counted = int(edges[0]), int(np.searchsorted(start, after))
        text = _LOWER[raw[low : int(edges[-1])]]
        yield row[:counted], *phrase_buckets(text, start - low, end - low, row, counted)


class GainPlanes:
    """The gains of all buckets as planes of one bit per bucket, positive and negative ones apart."""

    def __init__(self, gains: np.ndarray) -> None:
        self.planes = []
        for sign in (1, -1):
            size = np.maximum(sign * gains, 0)
            for place in range(int(size.max(initial=0)).bit_length()):
                bits = np.zeros(PLANE * 64, np.uint8)
                bits[: len(gains)] = (size >> place) & 1
                self.planes.append((sign << place, np.packbits(bits, bitorder="little").view(np.uint64)))

    def weigh(self, row: np.ndarray, bucket: np.ndarray, rows: int) -> np.ndarray:
        """Sum of gains over all (row, bucket) pairs of each row, repeated ones included."""
        cell, count = np.unique(row * (PLANE * 64) + bucket, return_counts=True)
        weight = np.zeros(rows, np.int64)
        place = 0
        while len(cell):
            odd = cell[(count & 1) == 1]
            if len(odd):  # only words of the plane that have a bit
                word = odd >> 6
                begin = np.flatnonzero(np.diff(word, prepend=-1))
                plane = np.bitwise_or.reduceat(np.uint64(1) << (odd & 63).astype(np.uint64), begin)
                owner, at = np.divmod(word[begin], PLANE)
                total = np.zeros(len(plane), np.int64)
                for value, gains in self.planes:
                    total += np.bitwise_count(plane & gains[at]).astype(np.int64) * value
                np.add.at(weight, owner, total << place)
            more = count > 1
            cell, count = cell[more], count[more] >> 1
            place += 1
        return weight


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, bucket in hashed_phrases(batch.column("text")):
            total += np.bincount(bucket, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    found = docs.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, every bucket
    counted once more than it occurs."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = GainPlanes(gains)
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, len(batch)), np.int64)
            for word_row, row, bucket in hashed_phrases(batch.column("text")):
                n_words += np.bincount(word_row, minlength=len(batch))
                n_features += np.bincount(row, minlength=len(batch))
                weight += planes.weigh(row, bucket, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n_words, n_features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents that have ``least_words`` words or more, those like the
    texts of ``target`` with a higher chance.

    Returns every document: ``doc_id``, ``n_features`` (its runs of one to three words),
    ``weight``, ``score`` and ``rank`` (from 1 by descending score, ties to the smaller doc_id;
    null if not drawn). The score is the weight plus noise that depends on the seed and doc_id
    alone, so the draw is without replacement and can be repeated. Words are letters, digits and
    all characters beyond ASCII, with A-Z in lower case. Null and empty texts have none and weigh
    0. Rows without doc_id are left out; rows that repeat one are documents of their own. Without
    target texts all buckets are equally frequent there.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))
    weighed = texts.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    # Sorted by range, the place within a partition and the sizes of those before it give the rank.
    ordered = (
        weighed.withColumn("score", F.col("weight") + noise)
        .orderBy((F.col("n_words") >= least_words).desc(), F.desc("score"), "doc_id")
        .withColumn("place", F.monotonically_increasing_id())
        .transform(checkpointed)
    )
    partition = F.shiftright("place", 33)
    sizes = ordered.groupBy(partition.alias("partition")).agg(F.count("*").alias("rows"), F.count_if(F.col("n_words") >= least_words).alias("long_enough"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("partition", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    drawn = (sizes.agg(F.sum("long_enough")).first()[0] or 0) * percent // 100
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ordered.withColumn("partition", partition).join(F.broadcast(starts), "partition").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def sample_like_benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's texts."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return sample_like_target(read("documents"), read("benchmark"))
