"""Predict the language of texts with a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_refinery.llm.hashing import slices, text_buffer

#: Bytes of a window, the filters' widths, and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Documents of each language, and windows of each of them, that training takes at most on average.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 400, 8

UNKNOWN = "und"
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

# Letters in either case are one symbol each, other ASCII bytes are symbol 0, others their own.
SYMBOL = np.zeros(256, np.int64)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = np.arange(27, 155)
N_SYMBOLS = 155


def windows(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the consecutive windows of all rows, and each window's row. The last window of a
    row is filled up with symbol 0."""
    count = -(-np.diff(bounds) // WINDOW)
    row = np.repeat(np.arange(len(count)), count)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[:-1][row] + turn * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    inside = at < bounds[1:][row][:, None]
    return np.where(inside, SYMBOL[raw[np.where(inside, at, 0)]], 0) if len(row) else at, row


class ByteNetwork:
    """Filters of several widths over byte symbols, their maxima over the window, and a softmax.

    A filter of width w has a weight for each of w places and each symbol there.
    """

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, N_SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def __setstate__(self, state: dict) -> None:
        """Sums of two neighbouring places' weights are looked up by pair of symbols."""
        self.__dict__.update(state)
        self.pairs = [
            [(f[k][:, None] + f[k + 1][None]).reshape(-1, FILTERS) for k in range(0, len(f) - 1, 2)] for f in self.filters
        ]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "pairs"}

    def responses(self, symbols: np.ndarray, f: int) -> np.ndarray:
        """Responses of the filters of one width at every place of every window."""
        weights, n = self.filters[f], symbols.shape[1] - WIDTHS[f] + 1
        total = weights[0][symbols[:, :n]]
        for k in range(1, len(weights)):
            total += weights[k][symbols[:, k : k + n]]
        return total

    def predict(self, symbols: np.ndarray) -> np.ndarray:
        """Probability of every language for each window."""
        pair = symbols[:, :-1] * N_SYMBOLS + symbols[:, 1:]
        pooled = []
        for f, width in enumerate(WIDTHS):
            n = WINDOW - width + 1
            total = np.take(self.pairs[f][0], pair[:, :n], axis=0)
            if width == 4:
                total += np.take(self.pairs[f][1], pair[:, 2 : 2 + n], axis=0)
            elif width == 3:
                total += np.take(self.filters[f][2], symbols[:, 2 : 2 + n], axis=0)
            pooled.append(total.max(axis=1))
        return softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.bias)

    def fit(self, symbols: np.ndarray, labels: np.ndarray, steps: int = 2500, batch: int = 64, seed: int = 7) -> None:
        """Minimise cross-entropy by Adam. Only the place of each filter's maximum gets a gradient."""
        rng = np.random.default_rng(seed)
        parameters = [*self.filters, self.out, self.bias]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        place = np.arange(FILTERS)
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(symbols), batch)
            x, y = symbols[pick], labels[pick]
            best, pooled = [], []
            for f in range(len(WIDTHS)):
                response = self.responses(x, f)
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = softmax(hidden @ self.out + self.bias)
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.out.T) * (hidden > 0)
            gradients = []
            for f, width in enumerate(WIDTHS):
                gradient = np.zeros_like(self.filters[f])
                for k in range(width):
                    symbol = np.take_along_axis(x, best[f] + k, axis=1)
                    np.add.at(gradient[k], (symbol, place[None]), back[:, f * FILTERS : (f + 1) * FILTERS])
                gradients.append(gradient)
            gradients += [hidden.T @ error, error.sum(axis=0)]
            rate = 0.01 * (1 - step / (steps + 1))
            for p, g, m, v in zip(parameters, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def learn_languages(labelled: DataFrame) -> ByteNetwork:
    """Train a network on documents with columns ``doc_id``, ``text`` and ``lang``.

    It is fitted on a sample: about ``SAMPLE_DOCUMENTS`` documents of each language, chosen by a
    hash of their id, and up to ``SAMPLE_WINDOWS`` windows spread over each. Documents without a
    language or text are not used; without any, the network knows no language.
    """
    known = labelled.where("doc_id is not null and lang is not null and length(text) > 0")
    counts = known.groupBy("lang").count().collect()  # a row for each class of the network
    if not counts:
        return ByteNetwork([])
    documents = F.create_map(*[F.lit(x) for row in counts for x in row])[F.col("lang")]
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * documents < (SAMPLE_DOCUMENTS << 20)
    sample = known.where(chosen).select("doc_id", "lang", "text")
    some = sample.mapInArrow(_spread_windows, "doc_id long, lang string, text binary").toPandas()
    some = some.sort_values(["doc_id", "lang", "text"])
    languages = sorted(some["lang"].unique())
    network = ByteNetwork(languages)
    symbols = SYMBOL[np.frombuffer(b"".join(some["text"]), np.uint8)].reshape(-1, WINDOW)
    labels = np.searchsorted(languages, some["lang"].to_numpy())
    share = np.bincount(labels)
    order = np.concatenate([np.resize(np.flatnonzero(labels == k), share.max()) for k in range(len(languages))])
    network.fit(symbols[order], labels[order])
    return network


def _spread_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to ``SAMPLE_WINDOWS`` windows of each text, from all over it."""
    for batch in batches:
        raw, bounds = text_buffer(batch.column("text"))
        rows, parts = [], []
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            n = -(-(b - a) // WINDOW)
            for w in np.unique(np.linspace(0, n - 1, min(n, SAMPLE_WINDOWS)).astype(int)) if n else []:
                rows.append(i)
                parts.append(raw[a + w * WINDOW : min(b, a + (w + 1) * WINDOW)].tobytes().ljust(WINDOW))
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(at), batch.column("lang").take(at), pa.array(parts, pa.binary())], ["doc_id", "lang", "text"]
        )


def identify_language(text: Column, network: ByteNetwork) -> Column:
    """Language of a whole text and its probability: a struct (lang, score). The probabilities of
    all its windows count by their letters. A null text or one without a letter is ``und`` with
    score 0."""

    @F.arrow_udf(PREDICTION)
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            raw, bounds = text_buffer(column)
            names, scores = [], []
            for a, b in slices(bounds, 1 << 17):
                total = np.zeros((b - a, len(network.languages)))
                weight = np.zeros(b - a)
                symbols, row = windows(raw, bounds[a : b + 1])
                for i in range(0, len(row), 64):
                    part = symbols[i : i + 64]
                    letters = (part > 0).sum(axis=1)
                    np.add.at(total, row[i : i + 64], network.predict(part) * letters[:, None])
                    np.add.at(weight, row[i : i + 64], letters)
                total /= np.maximum(weight, 1)[:, None]
                best = total.argmax(axis=1)
                names += [network.languages[k] for k in best]
                scores.append(np.clip(total.max(axis=1), 0, 1))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not network.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), identify(text)).otherwise(unknown)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id is not null")
    network = learn_languages(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), identify_language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
