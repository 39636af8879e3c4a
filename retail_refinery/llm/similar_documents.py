"""Exact similarity join of documents on word shingles, and what is built on it.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold.
The join searches a token-group matrix:

1. Documents with the same set are one entry. The set's hashes are cut into more ranges than
   two linked sets of that size can differ in, so linked sets agree on one range at least.
   Sets that agree with no other set on any range are done: they have no links.
2. The others are put into groups of similar sets (those with the same smallest partner), of
   bounded total size.
3. Each group keeps the union of its members' tokens. A pair of groups is looked at if members
   agree on as many ranges as linked sets must; a member's overlap with the other group's union bounds its overlap with
   each set in it, and only members whose bound reaches the threshold are compared, all at
   once, by a product of 0/1 matrices.

Every link is found and counted. A frequent shingle, line or passage does no harm, because a
range is shared only when all its hashes are. Sets are identified by a 64-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_refinery.llm.bit_filter import BitFilter
from retail_refinery.llm.components import connected_components
from retail_refinery.llm.hashing import mix, shingle_sets
from retail_refinery.llm.storage import checkpointed, release_shuffles

#: Tokens and sets that a group of similar sets holds on average at most (a larger set is alone).
GROUP_TOKENS, GROUP_SETS = 1 << 16, 1 << 10
#: Ratio between the largest and smallest set size of a size band.
BAND_RATIO = Fraction(5, 4)


def fingerprints(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An order-free 64-bit fingerprint of each row's values; 0 for a row without any."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    sums = total[bounds[1:]] - total[bounds[:-1]]
    size = np.diff(bounds)
    return np.where(size > 0, mix(sums + size.astype(np.uint64)), np.uint64(0)).view(np.int64)


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each band, and the number of ranges its sets are cut into: one more
    than the tokens in which two linked sets can differ if neither is larger than the band."""
    starts, ranges, low = [], [], 1
    while low < 1 << 40:
        high = max(low + 1, int(low * BAND_RATIO))  # first size of the next band
        starts.append(low)
        ranges.append(2 * (high - 1) * (100 - percent) // (100 + percent) + 1)
        low = high
    return np.array(starts), np.array(ranges)


def range_signatures(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the hash ranges of each row's sorted distinct values, their rows, and for
    each row how many signatures it shares with any linked set at least.

    A set is cut once for its own size band, and once for each later band in which a set can be
    similar enough. There are ``spare`` + 1 more ranges than a linked pair can differ in, so it
    agrees on that many, of which some could be empty on both sides: no more than either set
    has. Sets with more empty ranges than ``spare`` are cut again by further hashes.
    Below 80 % a set can be much smaller than a band it is cut for and leave more ranges empty,
    so there are more to spare.
    """
    starts, ranges = size_bands(percent)
    size = np.diff(bounds)
    found_rows, found = [], []
    least = np.full(len(size), 1 << 30)
    own = np.searchsorted(starts, size, side="right") - 1
    band, rows = own, np.flatnonzero(size > 0)
    while len(rows):
        reached = rows
        turn = 0
        while len(rows):
            spare = ranges[band[rows]] // (4 if percent >= 80 else 1) + (ranges[band[rows]] > 1)
            n_ranges = ranges[band[rows]] + spare
            at = np.repeat(bounds[rows] - np.concatenate([[0], np.cumsum(size[rows])[:-1]]), size[rows])
            local = np.repeat(np.arange(len(rows)), size[rows])
            tokens = values[at + np.arange(len(at))]
            hashed = tokens if turn == 0 else mix(tokens + np.uint64(turn))
            part = ((hashed >> np.uint64(32)) * n_ranges[local].astype(np.uint64)) >> np.uint64(32)
            if turn:  # the first cut follows the order of the tokens
                order = np.lexsort((part, local))
                tokens, part, local = tokens[order], part[order], local[order]
            new = np.ones(len(part), bool)
            new[1:] = (part[1:] != part[:-1]) | (local[1:] != local[:-1])
            begin = np.flatnonzero(new)
            sums = np.add.reduceat(mix(tokens ^ np.uint64(0x5BD1E995)), begin)
            label = (band[rows][local[begin]].astype(np.uint64) << np.uint64(32)) + part[begin] + np.uint64(turn << 52)
            found.append(mix(sums + mix(label + np.uint64(1))))
            found_rows.append(rows[local[begin]])
            empty = n_ranges - np.bincount(local[begin], minlength=len(rows))
            # A partner with few empty ranges is found by this cut; two sets with many need the next.
            least[rows] = np.minimum(least[rows], np.maximum(spare + 1 - empty, 1))
            rows = rows[empty > spare]
            turn += 1
        band = band + 1
        rows = reached[100 * size[reached] >= percent * starts[band[reached]]]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), least
    return np.concatenate(found).view(np.int64), np.concatenate(found_rows), least


def _describe(width: int, percent: int | None):
    """Arrow function: each document's set, or with ``percent`` the signatures of distinct sets."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, values, bounds in shingle_sets(batch.column("text"), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(np.diff(bounds)), pa.array(fingerprints(values, bounds))],
                    ["doc_id", "n_shingles", "set_id"],
                )

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for _, _, values, bounds in shingle_sets(batch.column("text"), width):
                marks = fingerprints(values, bounds)
                # Copies within a batch count once, so that a text that fills the table is few rows.
                first = np.zeros(len(marks), bool)
                first[np.unique(marks, return_index=True)[1]] = True
                first &= ~np.isin(marks, seen)
                seen = np.union1d(seen, marks)
                signature, row, least = range_signatures(values, bounds, percent)
                keep = first[row]
                yield pa.RecordBatch.from_arrays([pa.array(signature[keep]), pa.array(marks[row[keep]]), pa.array(least[row[keep]].astype(np.int32))], ["signature", "set_id", "least"])

    return sets if percent is None else signatures


class _Group:
    """Members of a group, their tokens, and the sorted union of these."""

    def __init__(self, members: pa.StructArray, width: int) -> None:
        ids, copies = (members.field(c).to_numpy() for c in ("set_id", "copies"))
        rows, sets = [], []
        for a, _, values, bounds in shingle_sets(members.field("text"), width):
            for i, mark in enumerate(fingerprints(values, bounds)):
                if mark == ids[a + i]:  # rows that repeat a doc_id can have another text
                    rows.append(a + i)
                    sets.append(values[bounds[i] : bounds[i + 1]])
        first = np.unique(ids[rows], return_index=True)[1]
        rows, sets = np.array(rows)[first], [sets[i] for i in first]
        self.ids, self.copies = ids[rows], copies[rows]
        self.size = np.array([len(s) for s in sets])
        self.tokens = np.concatenate(sets)
        self.owner = np.repeat(np.arange(len(sets)), self.size)
        self.union = np.unique(self.tokens) if len(sets) > 1 else sets[0]

    def found_in(self, union: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens are in ``union``, and their places there."""
        place = np.searchsorted(union, self.tokens)
        place[place == len(union)] = 0
        return union[place] == self.tokens, place


def linked(left: _Group, right: _Group, percent: int) -> np.ndarray:
    """Pairs (member of left, member of right) whose Jaccard similarity reaches the threshold."""
    hit_l, _ = left.found_in(right.union)
    hit_r, _ = right.found_in(left.union)
    open_l = _can_link(np.bincount(left.owner[hit_l], minlength=len(left.ids)), left.size, right.size.min(), percent)
    open_r = _can_link(np.bincount(right.owner[hit_r], minlength=len(right.ids)), right.size, left.size.min(), percent)
    rows_l, rows_r = np.flatnonzero(open_l), np.flatnonzero(open_r)
    if not len(rows_l) or not len(rows_r):
        return np.zeros((0, 2), np.int64)
    common = np.intersect1d(left.union, right.union, assume_unique=True)
    _, place_l = left.found_in(common)
    _, place_r = right.found_in(common)
    shared = np.zeros((len(rows_l), len(rows_r)))
    for a in range(0, len(common), 4096):  # blocks of columns keep the matrices small
        shared += _matrix(left, hit_l, place_l, rows_l, a) @ _matrix(right, hit_r, place_r, rows_r, a).T
    whole = left.size[rows_l][:, None] + right.size[rows_r][None, :] - shared
    pairs = np.argwhere(100 * shared >= percent * whole)
    return np.stack([rows_l[pairs[:, 0]], rows_r[pairs[:, 1]]], axis=1)


def _can_link(overlap: np.ndarray, size: np.ndarray, least: int, percent: int) -> np.ndarray:
    """If a set shares s tokens with another at most, their similarity is s / (sum of sizes - s) at most."""
    return (100 * overlap >= percent * size) & ((100 + percent) * overlap >= percent * (size + least))


def _matrix(group: _Group, hit: np.ndarray, place: np.ndarray, rows: np.ndarray, a: int) -> np.ndarray:
    line = np.full(len(group.ids), -1)
    line[rows] = np.arange(len(rows))
    use = hit & (place >= a) & (place < a + 4096) & (line[group.owner] >= 0)
    out = np.zeros((len(rows), 4096), np.float32)
    out[line[group.owner[use]], place[use] - a] = 1
    return out


def _compare(width: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                left = _Group(batch.column("left")[i].values, width)
                same = batch.column("same")[i].as_py()
                right = left if same else _Group(batch.column("right")[i].values, width)
                pairs = linked(left, right, percent)
                if same:
                    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
                if len(pairs):
                    yield _links(left, right, pairs, same)

    return compare


def _links(left: _Group, right: _Group, pairs: np.ndarray, same: bool) -> pa.RecordBatch:
    """One row per linked member: its links in the other group, and a member that all members of
    its part of the pair's graph lead to."""
    offset = 0 if same else len(left.ids)
    ids = left.ids if same else np.concatenate([left.ids, right.ids])
    a, b = pairs[:, 0], pairs[:, 1] + offset
    count = np.bincount(a, weights=right.copies[pairs[:, 1]], minlength=len(ids))
    if not same:
        count += np.bincount(b, weights=left.copies[pairs[:, 0]], minlength=len(ids))
    root = np.arange(len(ids))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = np.minimum(least, least[least])
        if (least == root).all():
            break
        root = least
    members = np.flatnonzero(count)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[members]), pa.array(ids[root[members]]), pa.array(count[members].astype(np.int64))],
        ["set_id", "leads_to", "links"],
    )


def _shared_ranges(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Signatures that several sets have: ``signature``, ``set_id``, ``least`` and ``hub``, the
    smallest of these sets."""
    rows = docs.mapInArrow(_describe(width, percent), "signature long, set_id long, least int")
    same = Window.partitionBy("signature").orderBy("set_id")
    return (
        rows.withColumns({"before": F.lag("set_id").over(same), "after": F.lead("set_id").over(same), "hub": F.first("set_id").over(same)})
        .where("before <> set_id or after <> set_id")
        .select("signature", "set_id", "least", "hub")
    )


def _grouped(classes: DataFrame, shared: DataFrame) -> DataFrame:
    """Give every set that shares a signature a group. Sets with the same smallest partner are
    similar; they are one group, or as many as bounded groups need."""
    hubs = shared.groupBy("set_id").agg(F.min("least").alias("least"), F.min("hub").alias("hub"))
    searched = classes.join(hubs, "set_id")
    parts = searched.groupBy("hub").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / GROUP_TOKENS), F.ceil(F.count("*") / GROUP_SETS)).alias("parts")
    )
    group = F.xxhash64("hub", F.pmod(F.xxhash64("set_id"), "parts")).alias("group_id")
    return searched.join(parts, "hub").select("doc_id", "set_id", "copies", "n_shingles", "least", group)


def _group_pairs(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Pairs of groups whose members agree on as many ranges as linked sets must: ``group_id``,
    the group with fewer tokens, and ``other_id``."""
    matrix = shared.join(grouped.select("set_id", "group_id"), "set_id").select("signature", "group_id").distinct()
    other = matrix.withColumnRenamed("group_id", "other_id")
    agreed = matrix.join(other, "signature").where("group_id < other_id").groupBy("group_id", "other_id").agg(F.count("*").alias("agreed"))
    least = grouped.groupBy("group_id").agg(F.min("least").alias("least"), F.sum("n_shingles").alias("tokens"))
    swapped = F.col("tokens") > F.col("other_tokens")
    return (
        agreed.join(least, "group_id")
        .where("agreed >= least")
        .join(least.select(F.col("group_id").alias("other_id"), F.col("least").alias("other_least"), F.col("tokens").alias("other_tokens")), "other_id")
        .where("agreed >= other_least")
        .select(F.when(swapped, F.col("other_id")).otherwise(F.col("group_id")).alias("group_id"), F.when(swapped, F.col("group_id")).otherwise(F.col("other_id")).alias("other_id"))
    )


def _only(ids: BitFilter):
    """Arrow function: documents that may be among ``ids``."""

    def only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.filter(pa.array(ids.may_have(batch.column("doc_id").to_numpy())))
            for at in range(0, len(found), 1000):  # small batches keep Spark's copies small
                yield found.slice(at, 1000)
            del batch, found
            pa.default_memory_pool().release_unused()  # workers live on, and Arrow keeps what it has freed

    return only


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more, and return one row per document: ``doc_id``, ``n_shingles`` (the
    set's size), ``component_id`` (the smallest doc_id reachable by links, itself included) and
    ``n_links`` (documents it is linked with).

    Words are runs of anything but white space, with A-Z in lower case. A text of fewer words is
    one shingle. A null text or one without words has none and is linked with nothing. Rows
    without doc_id are left out; rows that repeat a doc_id each keep their row. ``percent`` must
    be from 70 to 100: less similar sets agree on too few ranges to be found this way.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).where("doc_id is not null")
    sets = docs.mapInArrow(_describe(width, None), "doc_id long, n_shingles long, set_id long").transform(checkpointed)
    classes = (
        sets.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    shared = _shared_ranges(docs, width, percent).transform(checkpointed)
    grouped = _grouped(classes, shared).transform(checkpointed)
    release_shuffles(docs.sparkSession)  # signatures take more room than all that follows
    # Texts compress to a third of the size of their tokens, so groups carry these. Only texts
    # that share a signature are moved.
    searched = docs.mapInArrow(_only(BitFilter.of(grouped.select("doc_id"))), "doc_id long, text string")
    groups = searched.join(grouped, "doc_id").groupBy("group_id").agg(F.collect_list(F.struct("set_id", "copies", "text")).alias("members"))
    pairs = (
        _group_pairs(shared, grouped)
        .join(groups.withColumnRenamed("members", "left"), "group_id")
        .join(groups.select(F.col("group_id").alias("other_id"), F.col("members").alias("right")), "other_id")
        .select("left", "right", F.lit(False).alias("same"))
    )
    # A group's members are compared with each other where they are, without moving them again.
    alone = groups.where(F.size("members") > 1).select(F.col("members").alias("left"), F.lit(None).alias("right"), F.lit(True).alias("same"))
    compared = [x.mapInArrow(_compare(width, percent), "set_id long, leads_to long, links long") for x in (pairs, alone)]
    links = compared[0].union(compared[1]).transform(checkpointed)
    del searched, groups, pairs, alone, compared  # so that the room of moved texts can be released
    roots = connected_components(links.select(F.col("set_id").alias("a"), F.col("leads_to").alias("b")))
    release_shuffles(docs.sparkSession)
    members = classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    counted = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    found = members.join(smallest, "root").join(counted, "set_id", "left").select(
        "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sets.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, percent=85)
