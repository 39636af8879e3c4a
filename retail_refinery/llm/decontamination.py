"""Find documents that contain items of a benchmark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.llm.hashing import NOT_ALPHANUMERIC, shingle_sets, shingles, slices, text_buffer, words

#: Bytes of benchmark text that one pass over the documents searches for.
PASS_BYTES = 16 << 20


class ItemIndex:
    """MinHash index of benchmark items, partitioned by size.

    An item is indexed by its smallest shingle hashes. In each partition (sizes from one power
    of two to the next) they are one more than the shingles that its largest item may lack, so a
    text that contains enough of an item contains one of these.
    """

    def __init__(self, ids: np.ndarray, texts: pa.Array, width: int, percent: int) -> None:
        self.width, self.percent = width, percent
        found = [(a, values, bounds) for a, _, values, bounds in shingle_sets(texts, width, NOT_ALPHANUMERIC)]
        self.sets = [values[x:y] for _, values, bounds in found for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
        self.ids = ids
        size = np.array([len(s) for s in self.sets], np.int64)
        largest = (1 << np.ceil(np.log2(size + 1)).astype(np.int64)) - 1
        signed = largest - -(-largest * percent // 100) + 1
        keys = [s[:n] for s, n in zip(self.sets, signed, strict=True)]
        key = np.concatenate([*keys, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        order = np.argsort(key, kind="stable")
        self.key, self.item = key[order], item[order]
        self.some = np.zeros(1 << 20, bool)  # by the lowest bits: whether a hash can be a key
        self.some[(key & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Row, item, shared shingles and the item's shingles of every match in a text column."""
        raw, bounds = text_buffer(column)
        for a, b in slices(bounds):
            hashed, _, _, first = words(raw, bounds[a : b + 1], NOT_ALPHANUMERIC)
            values, edges = shingles(hashed, first, self.width)
            maybe = np.flatnonzero(self.some[(values & np.uint64(0xFFFFF)).astype(np.int64)])
            low = np.searchsorted(self.key, values[maybe], side="left")
            high = np.searchsorted(self.key, values[maybe], side="right")
            hit = high > low
            low, high = low[hit], high[hit]
            row = np.searchsorted(edges, maybe[hit], side="right") - 1
            once = np.unique(row * (len(self.key) + 1) + low, return_index=True)[1]  # a short item can repeat in a text
            pairs = {(r, int(i)) for r, x, y in zip(row[once].tolist(), low[once], high[once], strict=True) for i in self.item[x:y]}
            whole: dict[int, np.ndarray] = {}
            for r, i in sorted(pairs):
                if r not in whole:
                    whole[r] = np.unique(values[edges[r] : edges[r + 1]])
                shared = int(np.isin(self.sets[i], whole[r], assume_unique=True).sum())
                if 100 * shared >= self.percent * len(self.sets[i]):
                    yield a + r, i, shared, len(self.sets[i])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item of which it contains ``percent`` % of the distinct
    ``width``-word shingles or more: ``doc_id``, ``item_id``, ``shared`` and ``item_shingles``.

    Words are letters and digits in lower case, so case, punctuation and line breaks don't matter.
    An item of fewer words is one shingle of its own length, found anywhere in a document. Null or
    empty texts match nothing. Rows without doc_id or item_id are left out, repeated rows give one pair. The
    benchmark is searched for in passes of bounded size, each over all documents.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")
    )
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")
    )
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = None
    for turn in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).toArrow()
        ids, item_texts = some["item_id"].to_numpy(), some["text"].combine_chunks()
        length = np.minimum(word_counts(item_texts), width)
        indexes = [ItemIndex(ids[length == n], item_texts.filter(pa.array(length == n)), int(n), percent) for n in np.unique(length[length > 0])]
        hits = texts.mapInArrow(_search(indexes), "doc_id long, item_id long, shared long, item_shingles long")
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id", "item_id").agg(F.max("shared").alias("shared"), F.max("item_shingles").alias("item_shingles"))


def word_counts(texts: pa.Array) -> np.ndarray:
    raw, bounds = text_buffer(texts)
    found = [np.diff(words(raw, bounds[a : b + 1], NOT_ALPHANUMERIC)[3]) for a, b in slices(bounds)]
    return np.concatenate([np.zeros(0, np.int64), *found])


def _search(indexes: list[ItemIndex]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, index in ((batch, index) for batch in batches for index in indexes):
            found = np.array(list(index.search(batch.column("text"))), np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found[:, 0])), pa.array(index.ids[found[:, 1]]), pa.array(found[:, 2]), pa.array(found[:, 3])],
                ["doc_id", "item_id", "shared", "item_shingles"],
            )

    return search


def contaminated_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark table."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return contaminated_documents(read("documents"), read("benchmark"))
