"""Find and mask credentials in texts: known shapes, and strings too random to be words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

#: Strings that could be a key: long runs of base64 or token characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Character classes from the narrowest, and the bits per character from which a window of
#: ``WINDOW`` characters of that class counts as random.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[0-9A-Za-z]+"), 3.5),
    (re.compile(r"[0-9A-Za-z+/_=-]+"), 3.7),
)
WINDOW = 20
#: Signs of a made-up key, which make all of a string harmless if they are inside a word of it.
PLACEHOLDER = re.compile(r"example|placeholder|xxxx|0123456789|abcdefgh", re.IGNORECASE)
#: Harmless parts of a string, which say nothing about the others: identifiers in the 8-4-4-4-12
#: form, and placeholders that are words of their own.
HARMLESS = re.compile(
    r"(?<![0-9a-z])([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|example|placeholder|x{4,}|0123456789|abcdefgh)(?![0-9a-z])", re.IGNORECASE
)
PARTS = re.compile(r"[-+/_=]+")

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
_WEIGHT = [c * math.log2(c) if c else 0.0 for c in range(WINDOW + 2)]


def random_span(text: str, bits: float) -> tuple[int, int] | None:
    """From the first to the last window of ``text`` whose Shannon entropy reaches ``bits`` per
    character. Counts are updated as the window slides, one character in and one out."""
    count: dict[str, int] = {}
    weight, first, last = 0.0, None, 0
    enough = WINDOW * (math.log2(WINDOW) - bits)  # entropy = log2(n) - sum(c log2 c) / n
    for i, char in enumerate(text):
        c = count.get(char, 0)
        weight += _WEIGHT[c + 1] - _WEIGHT[c]
        count[char] = c + 1
        if i >= WINDOW:
            old = text[i - WINDOW]
            c = count[old]
            weight += _WEIGHT[c - 1] - _WEIGHT[c]
            count[old] = c - 1
        if i >= WINDOW - 1 and weight <= enough + 1e-9:
            first = i - WINDOW + 1 if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def is_allowed(text: str) -> bool:
    """Made-up keys, and words, dates, paths and slugs: every part all letters or all digits."""
    return all(p.isalpha() or p.isdigit() for p in PARTS.split(text) if p) or bool(PLACEHOLDER.search(text))


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, place of the kind in ``KINDS``, end), in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    known = sorted((a, b) for a, _, b in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        if m[0].isalpha():
            continue
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        harmless = [h.span() for h in HARMLESS.finditer(text, m.start(), m.end())]
        free = [piece for part in outside(m.start(), m.end(), known, at) for piece in outside(*part, harmless, 0)]
        for start, end in free:
            piece = text[start:end]
            if end - start < WINDOW or piece.isalpha() or is_allowed(piece):
                continue
            span = random_span(piece, next(b for shape, b in CLASSES if shape.fullmatch(piece)))
            if span:
                found.append((start + span[0], 3, start + span[1]))
    return sorted(found)


def outside(start: int, end: int, known: list[tuple[int, int]], at: int) -> Iterator[tuple[int, int]]:
    """The pieces from ``start`` to ``end`` that no known span, from the one at ``at`` on, covers."""
    while at < len(known) and known[at][0] < end:
        if known[at][1] <= start:
            at += 1
            continue
        if known[at][0] > start:
            yield start, known[at][0]
        start = max(start, known[at][1])
        at += 1
    if start < end:
        yield start, end


@F.arrow_udf(SPANS)
def _spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    shape = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for column in texts:
        rows, bounds = [], [0]
        for value in column:
            text = value.as_py()
            rows += find_spans(text) if text else []
            bounds.append(len(rows))
        fields = [pa.array([KINDS[k] for _, k, _ in rows], pa.string()), pa.array([a for a, _, _ in rows], pa.int32()), pa.array([b for _, _, b in rows], pa.int32())]
        yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(shape)))


@F.arrow_udf(T.StringType())
def _masked(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        yield pa.array([v and mask_text(v) for v in column.to_pylist()], pa.string())


def mask_text(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping ones are replaced together."""
    out, done = [], 0
    for a, _, b in find_spans(text):
        if a >= done:
            out += [text[done:a], mask]
        done = max(done, b)
    return "".join(out) + text[done:] if out else text


def find_secrets(text: Column) -> Column:
    """Secrets of a text column: an array of (kind, start, end) in code points, end exclusive,
    by start and then kind. Kinds: ``assign`` (a password, secret, token or key with its value),
    ``access`` (access key ids), ``hex`` (24 or more hex digits) and ``entropy`` (other strings
    with a random stretch). A null or empty text has none."""
    return _spans(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Documents with every secret in ``text`` replaced by ``[secret]``; all columns stay."""
    return docs.withColumn("text", _masked("text"))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, and where they all are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id is not null")
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda s: s.kind != "entropy")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
