"""Byte-pair encoding of whole texts to token ids, and back."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of an unsplit piece that are encoded at once; merging takes more than linear time.
LEAF = 1024


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary in a tokenizer JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        to_byte = _printable_bytes()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in token): i for token, i in ids.items() if token not in special}
        merges = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError(f"{path}: token ids must follow the order of merges")
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.special = special
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, special tokens in it included."""
        if len(text) <= LEAF or not _has_long_run(text):
            return self.split.encode(text, allowed_special="all", disallowed_special=())
        ids: list[int] = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            short: list[str] = []  # neighbouring pieces that are encoded as usual
            for piece in regex.findall(SPLIT, part):
                if len(piece) <= LEAF:
                    short.append(piece)
                    continue
                ids += self._pieces(short) + self.encode_unsplit(piece)
                short = []
            ids += self._pieces(short)
        return ids

    def _pieces(self, pieces: list[str]) -> list[int]:
        return [i for p in pieces for i in self.whole.encode_ordinary(p)]

    def encode_unsplit(self, piece: str) -> list[int]:
        """Ids of a long piece that is merged as one: its leaves are encoded in parallel, then
        neighbours are joined two by two until one list is left."""
        parts = self.whole.encode_ordinary_batch([piece[i : i + LEAF] for i in range(0, len(piece), LEAF)], num_threads=2)
        while len(parts) > 1:
            joined = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = joined + parts[len(parts) - len(parts) % 2 :]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two neighbouring stretches as one. A growing window around the join is encoded
        again until its first and last token are those that the two sides have there. Then every
        two neighbours in the result are neighbours in some exact encoding, which makes the
        whole exact, as byte-pair merges never reach past a pair that stays apart."""
        reach = 2
        while True:
            a, b = left[-reach:], right[:reach]
            try:
                again = self.whole.encode_ordinary(self.whole.decode_bytes(a + b).decode())
            except UnicodeDecodeError:  # the window cuts a character
                again = []
            agree_left = reach >= len(left) or again[:1] == a[:1]
            agree_right = reach >= len(right) or again[-1:] == b[-1:]
            if again and agree_left and agree_right:
                return left[:-reach] + again + right[reach:]
            reach *= 2

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included."""
        return self.split.decode_bytes(ids).decode("utf-8", errors="replace")


def _printable_bytes() -> dict[str, int]:
    """Byte of each character that stands for one in a vocabulary file: printable Latin-1
    characters are their own byte, the others follow from U+0100 in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _has_long_run(text: str) -> bool:
    """Whether a stretch without, or of only, white space is longer than ``LEAF``."""
    return max(map(len, text.split()), default=0) > LEAF or re.search(rf"\s{{{LEAF}}}", text) is not None


@functools.cache
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once in each process."""
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``token_ids``, the ids as little-endian
    unsigned 32-bit integers in one binary value. A null text is encoded as an empty one. Rows
    without doc_id are left out. ``tokenizer_file`` must be readable on every executor."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(tokenizer_file)
        for batch in batches:
            ids = [np.array(encoder.encode(t.as_py() or ""), "<u4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, token_ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts of :func:`encode_documents`'s rows: ``doc_id``, ``token_ids`` and ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(tokenizer_file)
        for batch in batches:
            texts = [decoder.decode(np.frombuffer(t.as_py(), "<u4").tolist()) for t in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids binary, text string")


def token_round_trip_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    decoded = decode_documents(encode_documents(docs, path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
