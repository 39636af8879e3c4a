"""Find word sequences that occur together far more often than their parts do apart.

Phrases are counted by fingerprint. Prefix sums of a polynomial over a text's words give the
fingerprint of any run of words by one subtraction. Pairs are counted only if both words are
frequent, and longer phrases if all their pairs are, so rare combinations, most of any corpus,
never leave the task that reads them. Each fingerprint points to a document that has it. Only
there are frequent phrases read as text, and their text confirms that all occurrences were the
same phrase; fingerprints that fail this are counted again by text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_refinery.llm.bit_filter import BitFilter
from retail_refinery.llm.hashing import mix, pieces, powers, text_buffer, words
from retail_refinery.llm.storage import checkpointed

#: Words of the longest phrase.
LONGEST = 4
#: Phrases that a task holds before it adds up equal ones.
HELD_PHRASES = 1 << 21
UNKNOWN_LANGUAGE = "und"
#: No phrase reaches over one of these; they, spaces and tabs end a word.
SEPARATORS = ".,;:!?\n\v\f\r"
_SEPARATES = np.isin(np.arange(256), list(SEPARATORS.encode()))
_ENDS_WORD = _SEPARATES | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Piece:
    """The words of some texts and the fingerprints of their phrases."""

    def __init__(self, raw: np.ndarray, bounds: np.ndarray, after: int, languages: np.ndarray, bits: int) -> None:
        """``languages``: a hash for each text. Phrases that start from ``after`` on don't count."""
        hashed, self.start, self.end, first = words(raw, bounds, _ENDS_WORD)
        self.raw, self.bits = raw, np.uint64(64 - bits)
        self.row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        self.language = languages[self.row]
        self.counted = int(np.searchsorted(self.start, after))
        low = int(bounds[0])
        breaks = low + np.flatnonzero(_SEPARATES[raw[low : int(bounds[-1])]])
        self.part = np.searchsorted(breaks, self.start) + self.row  # equal for words that can be in one phrase
        up, self.down = powers(len(hashed) + 1)
        self.total = _sums(hashed * up[:-1])
        # Something else about each word, to tell phrases apart that share a fingerprint.
        look = _LOWER[raw[self.start]] * np.uint64(7) + _LOWER[raw[self.end - 1]] + (self.end - self.start).astype(np.uint64) * np.uint64(65599)
        self.look = _sums(mix(hashed ^ mix(look)) * up[:-1])

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``n`` words, and how often each counts. The empty phrase
        starts each text and counts its words."""
        at = np.arange(min(self.counted, max(len(self.part) - max(n, 1) + 1, 0)))
        if n == 0:
            at = _begins(self.row[at])
            return at, np.diff(at, append=self.counted)
        at = at[self.part[at] == self.part[at + n - 1]]
        return at, np.ones(len(at), np.int64)

    def marks(self, at: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of the phrases of ``n`` words from ``at`` on, different in each language."""
        return (mix((self.total[at + n] - self.total[at]) * self.down[at] + self.language[at] + np.uint64(n)) >> self.bits).view(np.int64)

    def checks(self, at: np.ndarray, n: int) -> np.ndarray:
        """A number of 16 bits for each phrase and language, apart from its fingerprint."""
        return (mix((self.look[at + n] - self.look[at]) * self.down[at] - self.language[at]) >> np.uint64(48)).astype(np.int64)

    def text(self, at: int, n: int) -> str:
        return b" ".join(_LOWER[self.raw[self.start[i] : self.end[i]]].tobytes() for i in range(at, at + n)).decode()


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


def _pieces(batch: pa.RecordBatch, bits: int) -> Iterator[tuple[int, Piece]]:
    """Pieces of a batch's texts, each with its first row."""
    coded = batch.column("lang").dictionary_encode()
    hashes = [int.from_bytes(hashlib.sha256(x.encode()).digest()[:8], "little") for x in coded.dictionary.to_pylist()]
    languages = np.array(hashes, np.uint64)[coded.indices.to_numpy()]
    raw, bounds = text_buffer(batch.column("text"))
    for a, edges, after in pieces(raw, bounds, _ENDS_WORD, LONGEST):
        yield a, Piece(raw, edges, after, languages[a : a + len(edges) - 1], bits)


def _begins(ordered: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]]))


def _sum_equal(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """A place of each distinct key, and the sums of ``values`` over all its places."""
    order = np.argsort(keys)
    begin = _begins(keys[order])
    return order[begin], *(np.add.reduceat(v[order], begin) if len(begin) else v for v in values)


def _count(lengths: list[int], known: int, frequent: BitFilter | None, bits: int):
    """Arrow function: counts of the phrases of some lengths in which all phrases of ``known``
    words may be ``frequent``."""

    def summed(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        mark, times, check, row = (np.concatenate(x) for x in zip(*found, strict=True))
        at, n, checks = _sum_equal(mark, times, check * times)
        columns = [pa.array(mark[at]), pa.array(n), pa.array(checks), batch.column("doc_id").take(pa.array(row[at]))]
        return pa.RecordBatch.from_arrays(columns, ["mark", "n", "checks", "doc_id"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, piece in _pieces(batch, bits):
                for n in lengths:
                    at, times = piece.phrases(n)
                    for skip in range(n - known + 1) if frequent else ():
                        keep = frequent.may_have(piece.marks(at + skip, known))
                        at, times = at[keep], times[keep]
                    found.append((piece.marks(at, n), times, piece.checks(at, n), a + piece.row[at]))
                if sum(len(f[0]) for f in found) >= HELD_PHRASES:
                    yield summed(batch, found)
                    found = []
            if found:
                yield summed(batch, found)

    return count


def _read(wanted: BitFilter, pointed: BitFilter | None, bits: int):
    """Arrow function: phrases whose fingerprint may be ``wanted`` as text, and their number, from
    the documents that may be ``pointed`` at, or from all."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if pointed is not None:
                batch = batch.filter(pa.array(pointed.may_have(batch.column("doc_id").to_numpy())))
            for a, piece in _pieces(batch, bits):
                for n in range(LONGEST + 1):
                    at, times = piece.phrases(n)
                    mark = piece.marks(at, n)
                    keep = wanted.may_have(mark)
                    at, mark, times = at[keep], mark[keep], times[keep]
                    check = piece.checks(at, n)
                    first, times = _sum_equal(mark.view(np.uint64) ^ mix(check.astype(np.uint64)), times)
                    texts = [piece.text(i, n) for i in at[first].tolist()]
                    language = batch.column("lang").take(pa.array(a + piece.row[at[first]]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mark[first]), pa.array(check[first]), language, pa.array(texts, pa.string()), pa.array(times)],
                        ["mark", "check", "lang", "phrase", "n"],
                    )

    return read


def frequent_phrases(docs: DataFrame, least: int, bits: int = 64) -> DataFrame:
    """All phrases of up to ``LONGEST`` words with ``least`` occurrences or more: ``lang``,
    ``phrase`` and ``n``, exactly. The empty phrase stands for all words of a language.

    ``docs`` has ``doc_id``, ``lang`` and ``text``, the first two without nulls. ``bits``: width of a fingerprint.
    """
    levels, frequent = [], None
    for lengths in ([0, 1], [2], list(range(3, LONGEST + 1))):
        counted = (
            docs.mapInArrow(_count(lengths, lengths[0] - 1, frequent, bits), "mark long, n long, checks long, doc_id long")
            .groupBy("mark").agg(F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("doc_id").alias("doc_id"))
            .where(F.col("n") >= least)
            .transform(checkpointed)
        )
        frequent = BitFilter.of(counted.select("mark"))
        levels.append(counted)
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    counts = counts.groupBy("mark").agg(F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("doc_id").alias("doc_id")).transform(checkpointed)
    wanted, pointed = BitFilter.of(counts.select("mark")), BitFilter.of(counts.select("doc_id").distinct())
    fields = "mark long, check long, lang string, phrase string, n long"
    texts = docs.mapInArrow(_read(wanted, pointed, bits), fields).groupBy("mark").agg(F.min(F.struct("phrase", "lang", "check")).alias("seen"))
    found = counts.join(texts, "mark").withColumn("same", F.col("n") * F.col("seen.check") == F.col("checks")).transform(checkpointed)
    phrases = found.where("same").select("seen.lang", "seen.phrase", "n")
    mixed = found.where("not same").select("mark")
    if mixed.isEmpty():
        return phrases
    again = docs.mapInArrow(_read(BitFilter.of(mixed), None, bits), fields).join(mixed, "mark", "left_semi")
    return phrases.union(again.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, most: int = 2000, bits: int = 64) -> DataFrame:
    """The phrases of two to four words whose parts belong together most, for each language:
    ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it is cut into, ``n`` all words of the
    language. The score is 2,000,000 * a / (l + r), rounded down, at the cut where it is lowest
    (the first of several). Phrases with fewer than ``least`` occurrences don't count, nor do
    those of which ``inside_percent`` % or more are part of one longer phrase. Ties go to the
    more frequent phrase, then to the first in byte order. The first ``most`` of each language are returned.

    Words are runs of anything but spaces, tabs and the marks in ``SEPARATORS``, with A-Z in lower case; a
    phrase reaches over none of these marks. A null language is ``und``. Null and empty texts have
    no words; rows without doc_id are left out, repeated rows count each.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    phrases = frequent_phrases(texts, least, bits).transform(checkpointed)
    parted = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    run = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    count = lambda part, n: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    cut = (
        parted.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
        .select("lang", "phrase", F.col("n").alias("a"), "k", run(F.lit(1), F.col("k")).alias("left"), run(F.col("k") + 1, F.size("words")).alias("right"))
        .join(count("left", "l"), ["lang", "left"])
        .join(count("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    size = F.size("words")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: run(i, n)),
    ))
    longer = parted.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        cut.join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
        .select("lang", "phrase", "a", "cut.*")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= most)
        .join(phrases.where("phrase = ''").select("lang", "n"), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
