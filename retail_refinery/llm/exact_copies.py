"""Find documents whose texts are the same but for white space, against an index of earlier ones.

Texts seen before are kept as an index: one row for each bucket of digests, holding a minimal
perfect hash of them. Its slots hold the whole digest, how many documents have it, and which of
these stays. A new text is looked up with a few array reads and compared with the digest in its
slot; texts that aren't there are grouped by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.llm.hashing import mix
from retail_refinery.llm.storage import checkpointed

#: Digests of an index bucket on average.
BUCKET_DIGESTS = 1 << 14
#: Rows of a group of equal texts that one task handles on average.
PART_ROWS = 1 << 14
DIGEST_BYTES = 32

#: What stays of a group: the longest text, then the smallest doc_id, then the first of repeated rows.
HOLDER = "struct<shorter: long, doc_id: long, row: long>"
INDEX = f"bucket long, levels array<long>, taken binary, digests binary, copies array<long>, holders array<{HOLDER}>"


class PerfectHash:
    """Gives each of n known digests its own slot from 0 to n - 1.

    A digest takes the first level on which it has a place for itself, out of twice as many
    places as digests are left. Its slot is the number of taken places before that one.
    """

    def __init__(self, levels: list[int], taken: np.ndarray) -> None:
        self.levels, self.taken = levels, taken
        self.slot = np.cumsum(taken) - 1

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        """``digests``: one row of bytes each, all distinct."""
        levels, taken, left = [], [], digests
        while len(left):
            levels.append(2 * len(left))
            place = cls._place(left, len(levels), levels[-1])
            alone = np.bincount(place, minlength=levels[-1]) == 1
            taken.append(alone)
            left = left[~alone[place]]
        return cls(levels, np.concatenate([*taken, np.zeros(0, bool)]))

    @staticmethod
    def _place(digests: np.ndarray, level: int, places: int) -> np.ndarray:
        halves = np.ascontiguousarray(digests[:, :16]).view(np.uint64)
        return (mix(halves[:, 0] + mix(halves[:, 1] + np.uint64(level))) % np.uint64(places)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest. One that isn't known gets -1 or the slot of another."""
        found = np.full(len(digests), -1)
        left, start = np.arange(len(digests)), 0
        for level, places in enumerate(self.levels, 1):
            at = start + self._place(digests[left], level, places)
            hit = self.taken[at]
            found[left[hit]] = self.slot[at[hit]]
            left = left[~hit]
            start += places
        return found


def _as_rows(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint8).reshape(-1, DIGEST_BYTES)


def _build(table: pa.Table) -> pa.Table:
    """One bucket of classes as a row of the index."""
    table = table.combine_chunks()
    digests = _as_rows(table["digest"])
    hashed = PerfectHash.of(digests)
    order = np.argsort(hashed.find(digests))
    in_slots = table.take(pa.array(order))
    row = {
        "bucket": table["bucket"][0].as_py(),
        "levels": hashed.levels,
        "taken": np.packbits(hashed.taken).tobytes(),
        "digests": digests[order].tobytes(),
        "copies": in_slots["copies"].to_pylist(),
        "holders": in_slots["holder"].to_pylist(),
    }
    return pa.Table.from_pylist([row], schema=_INDEX_SCHEMA)


_HOLDER_TYPE = pa.struct([("shorter", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64())])
_INDEX_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()), ("levels", pa.list_(pa.int64())), ("taken", pa.binary()), ("digests", pa.binary()),
        ("copies", pa.list_(pa.int64())), ("holders", pa.list_(_HOLDER_TYPE)),
    ]
)
_CLASS_SCHEMA = pa.schema([("digest", pa.binary()), ("copies", pa.int64()), ("holder", _HOLDER_TYPE)])


def _look_up(index: pa.Table, new: pa.Table) -> pa.Table:
    """Classes of a bucket: known digests, with what the new texts change, then the unknown ones."""
    new = new.select(_CLASS_SCHEMA.names).combine_chunks().cast(_CLASS_SCHEMA)
    if not len(index):
        return new
    row = index.to_pylist()[0]
    levels, holders, copies = row["levels"], row["holders"], np.array(row["copies"])
    known = np.frombuffer(row["digests"], np.uint8).reshape(-1, DIGEST_BYTES)
    taken = np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(levels)).astype(bool)
    digests = _as_rows(new["digest"])
    slot = PerfectHash(levels, taken).find(digests)
    repeats = (slot >= 0) & (known[slot] == digests).all(axis=1)
    order = lambda holder: (holder["shorter"], holder["doc_id"], holder["row"])
    for at, more, holder in zip(slot[repeats].tolist(), *(new.filter(pa.array(repeats))[c].to_pylist() for c in ("copies", "holder")), strict=True):
        copies[at] += more
        holders[at] = min(holders[at], holder, key=order)
    seen = pa.table([pa.array([d.tobytes() for d in known], pa.binary()), pa.array(copies), pa.array(holders, _HOLDER_TYPE)], schema=_CLASS_SCHEMA)
    return pa.concat_tables([seen, new.filter(pa.array(~repeats))])


def _classes(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("digest", *keys).agg(F.sum("copies").alias("copies"), F.min("holder").alias("holder"))


def _buckets(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def build_index(classes: DataFrame, buckets: int) -> DataFrame:
    """Index of distinct digests, one row per bucket: see ``INDEX``."""
    return classes.select("*", _buckets(buckets)).groupBy("bucket").applyInArrow(_build, INDEX)


def exact_copies(docs: DataFrame, seen: Column) -> DataFrame:
    """Group documents with equal texts: one row per document with ``doc_id``, ``keep_id`` (the
    document of its group that stays), ``group_size``, ``kept`` (whether it is the one) and
    ``text_sha256``.

    Texts are equal if they are the same without white space (space, tab, line breaks); a null
    text is an empty one. The longest text stays, in code points and white space included; of several
    the smallest doc_id, and of rows that repeat a doc_id one. Documents for which ``seen`` is
    true are indexed as earlier ones, the others are looked up; the result doesn't depend on it.
    Rows without doc_id are left out.

    Only digests are moved, and a very large group is split into parts that know their result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = (
        docs.where("doc_id is not null")
        .select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(F.translate(text, " \t\n\x0b\x0c\r", "").cast("binary"), 256)).alias("digest"),
            F.length(text).cast("long").alias("length"),
            F.coalesce(seen, F.lit(False)).alias("seen"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .transform(checkpointed)
    )
    parts = rows.count() // PART_ROWS + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "row"), F.lit(parts)))
    holder = F.struct((-F.col("length")).alias("shorter"), "doc_id", "row").alias("holder")
    counted = _classes(rows.select("digest", "part", "seen", F.lit(1).cast("long").alias("copies"), holder), "part", "seen").transform(checkpointed)
    classes = _classes(counted, "seen").transform(checkpointed)
    buckets = classes.count() // BUCKET_DIGESTS + 1
    index = build_index(classes.where("seen"), buckets).transform(checkpointed)
    new = classes.where("not seen").select("digest", "copies", "holder", _buckets(buckets))
    whole = index.groupBy("bucket").cogroup(new.groupBy("bucket")).applyInArrow(_look_up, f"digest binary, copies long, holder {HOLDER}")
    known = counted.select("digest", "part").distinct().join(whole, "digest")
    return rows.join(known, ["digest", "part"]).select(
        "doc_id",
        F.col("holder.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("holder.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts among all documents. About half of them, by a hash of the doc_id, are indexed
    as earlier ones, and the others looked up."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), F.xxhash64("doc_id") < 0)
