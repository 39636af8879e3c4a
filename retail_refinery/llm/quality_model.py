"""Grade documents with an ordinal regression on hashed words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.llm.hashing import NOT_ALPHANUMERIC, mix, slices, text_buffer, words

FOLDED = np.arange(256)
FOLDED[65:91] += 32

#: Places that features are hashed to.
PLACES = 1 << 17
#: Documents of each grade that training takes at most on average, so that a rare grade's words are learned too.
SAMPLE_DOCUMENTS = 6_000
#: Standard errors by which a grade's number of documents with a feature is off the expected number
#: when the feature's weight is half free; with less evidence weights shrink, but none is ruled out.
#: In a small sample that no feature is so clear in, the clearest one's is half free.
CLEAR = 7.0


def features(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, weight and row of the features of each text: its words (letters and digits) in lower
    case, their first five bytes, which many forms of a word share, the last three bytes between white space as written, which show capitals, marks and
    markup, and one feature for words that repeat the one before. A feature weighs the fourth
    root of its share of the text, so that one word still counts in a long text."""
    plain, begin, stop, edges = words(raw, bounds, NOT_ALPHANUMERIC)
    hashed, start, end, first = words(raw, bounds)
    rows = np.arange(len(bounds) - 1)
    row, plain_row = np.repeat(rows, np.diff(first)), np.repeat(rows, np.diff(edges))
    tail = np.zeros(len(end), np.uint64)
    for k in (1, 2, 3):
        tail = tail * np.uint64(257) + np.where(end - k >= start, raw[np.maximum(end - k, 0)], 0).astype(np.uint64)
    stem = np.zeros(len(begin), np.uint64)
    for k in range(5):
        stem = stem * np.uint64(257) + np.where(begin + k < stop, FOLDED[raw[np.minimum(begin + k, len(raw) - 1)]], 0).astype(np.uint64)
    place = np.concatenate([plain, mix(stem), mix(tail + np.uint64(1 << 40))]) % np.uint64(PLACES)
    again = row[1:][(hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])]
    key = np.concatenate([np.concatenate([plain_row, plain_row, row]) * PLACES + place.astype(np.int64), again * PLACES])
    key, count = np.unique(key, return_counts=True)
    row = key // PLACES
    return key % PLACES, ((count / np.maximum(np.diff(first), 1)[row]) ** 0.25).astype(np.float32), row


class OrdinalModel:
    """Cumulative-link regression: P(grade > k) = sigmoid(w . x - threshold k), with the same
    weights for all grades and ascending thresholds."""

    def __init__(self, grades: int) -> None:
        self.weights = np.zeros(PLACES, np.float32)
        self.thresholds = np.linspace(-1.0, 1.0, grades - 1)

    def tails(self, place: np.ndarray, weight: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """P(grade > k) for each row and each k."""
        score = np.bincount(row, weights=self.weights[place] * weight, minlength=rows)
        return sigmoid(score[:, None] - self.thresholds)

    def fit(self, place: np.ndarray, weight: np.ndarray, row: np.ndarray, grades: np.ndarray, steps: int = 80, decay: float = 0.01) -> None:
        """Find the most likely weights and thresholds; every grade counts alike. ``row`` ascends.

        Weights are drawn to zero by ``decay``, spread over all rows, and the more the less a
        feature tells the grades apart by itself, so that words which documents of a grade share
        get weights before those of single documents.

        The slope of a grade's log-likelihood in the score is 1 - P(> its lower threshold) -
        P(> its upper one), where the outermost thresholds are infinite."""
        rows, top, at = len(grades), len(self.thresholds), np.arange(len(grades))
        documents = np.bincount(grades, minlength=top + 1)
        order = np.argsort(place, kind="stable")  # sums over a feature's rows are sums of neighbours
        used, begin = _runs(place)
        filled, first = _runs(row)
        row_of = row[order]
        having = np.zeros((top + 1, PLACES))
        for g in range(top + 1 if len(used) else 0):
            having[g, used] = np.add.reduceat((grades == g).astype(np.float32)[row_of], begin)
        expected = having.sum(axis=0) * (documents / rows)[:, None]
        evidence = ((having - expected) ** 2 / (expected + 1)).max(axis=0) ** 2
        scale = (evidence / (evidence + min(CLEAR**4, evidence.max() + 1e-9))).astype(np.float32)
        weight = weight * scale[place]
        weight_of = weight[order]
        del order, row
        each = (1 / np.maximum(documents, 1))[grades]
        each /= each.sum()

        def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            thresholds, weights = x[:top], np.zeros(PLACES, np.float32)
            if (np.diff(thresholds) <= 0).any():
                return np.inf, x
            weights[used] = x[top:]
            score = np.zeros(rows)
            score[filled] = np.add.reduceat(weights[place] * weight, first) if len(first) else 0
            above = np.concatenate([np.ones((rows, 1)), sigmoid(score[:, None] - thresholds), np.zeros((rows, 1))], axis=1)
            low, high = above[at, grades], above[at, grades + 1]
            chance = np.maximum(low - high, 1e-12)
            slope = (-each * (1 - low - high)).astype(np.float32)
            by_feature = np.add.reduceat(slope[row_of] * weight_of, begin) if len(begin) else np.zeros(0)
            down = np.bincount(grades, weights=each * low * (1 - low) / chance, minlength=top + 1)[1:]
            up = np.bincount(grades, weights=each * high * (1 - high) / chance, minlength=top + 1)[:-1]
            return -(each * np.log(chance)).sum() + decay / rows / 2 * (x @ x), np.concatenate([down - up, by_feature]) + decay / rows * x

        x = minimise(loss, np.concatenate([self.thresholds, np.zeros(len(used))]), steps)
        self.thresholds = x[:top]
        self.weights[used] = x[top:] * scale[used]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, and where each begins when the values are sorted."""
    count = np.bincount(values)
    found = np.flatnonzero(count)
    return found, (np.cumsum(count) - count)[found]


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int, memory: int = 10) -> np.ndarray:
    """Limited-memory BFGS: ``loss`` gives the value and gradient at a point."""
    value, gradient = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, along = gradient.copy(), []
        for moved, turned in reversed(past):
            along.append(moved @ direction / (moved @ turned))
            direction -= along[-1] * turned
        direction *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / (np.linalg.norm(gradient) + 1e-12)
        for (moved, turned), a in zip(past, reversed(along), strict=True):
            direction += (a - turned @ direction / (moved @ turned)) * moved
        length = 1.0
        while True:
            tried = x - length * direction
            new_value, new_gradient = loss(tried)
            if new_value <= value - 1e-4 * length * (gradient @ direction):
                break
            length /= 2
            if length < 1e-6:
                return x
        if (tried - x) @ (new_gradient - gradient) > 1e-12:
            past = [*past, (tried - x, new_gradient - gradient)][-memory:]
        settled = value - new_value < 1e-7 * value
        x, value, gradient = tried, new_value, new_gradient
        if settled:
            break
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def learn_grades(docs: DataFrame, graded: DataFrame, grades: int) -> OrdinalModel:
    """Train a model on ``graded`` (``doc_id``, ``grade`` from 0 to ``grades`` - 1). It is fitted
    on about ``SAMPLE_DOCUMENTS`` documents of each grade, or all if there are fewer, chosen by a
    hash of their id. Rows without an id or grade are not used."""
    graded = graded.where("doc_id is not null and grade is not null")
    counts = {grade: n for grade, n in graded.groupBy("grade").count().collect()}
    limit = F.lit(0)
    for grade, n in counts.items():
        limit = F.when(F.col("grade") == grade, (SAMPLE_DOCUMENTS << 20) // n + 1).otherwise(limit)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < limit
    # The sample is bounded, so it goes to the texts and these stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(graded.where(chosen)), "doc_id")
    place, weight, row, grade = _collected(sample)
    model = OrdinalModel(grades)
    if len(grade):
        model.fit(place, weight, row, grade)
    return model


def _collected(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, weight and row of the features of all texts, and each row's grade."""
    rows = sample.mapInArrow(_pack, "grade int, place binary, weight binary").toArrow()
    joined = lambda name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for x in rows[name])])
    size = np.array([len(x.as_py()) // 4 for x in rows["place"]], np.int64)
    return joined("place", np.int32), joined("weight", np.float32), np.repeat(np.arange(len(size), dtype=np.int32), size), rows["grade"].to_numpy()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, bounds = text_buffer(batch.column("text"))
        for a, b in slices(bounds):
            place, weight, row = features(raw, bounds[a : b + 1])
            edges = np.searchsorted(row, np.arange(b - a + 1))
            cut = lambda x, kind: pa.array([x[i:j].astype(kind).tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade")[a:b].cast(pa.int32()), cut(place, np.int32), cut(weight, np.float32)], ["grade", "place", "weight"]
            )


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Grade every whole text: ``doc_id``, ``expected_grade`` and ``tails``, the probabilities of a
    grade above 0, above 1 and so on. A null or empty text has no features and gets what the
    thresholds alone say. Rows without doc_id are left out."""

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_buffer(batch.column("text"))
            for a, b in slices(bounds):
                tails = model.tails(*features(raw, bounds[a : b + 1]), b - a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))],
                    ["doc_id", "expected_grade", "tails"],
                )

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(grade, "doc_id long, expected_grade double, tails array<double>")


def graded_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is worth keeping.

    Grades follow the labels: 0 toxic, 1 poor, 2 good. ``p_clean`` is the probability of a grade
    above 0 and ``p_good`` of a grade above 1; documents more likely good than not are selected.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", grade.alias("grade"))
    return grade_documents(docs, learn_grades(docs, labels, 3)).select(
        "doc_id", "expected_grade", F.col("tails")[0].alias("p_clean"), F.col("tails")[1].alias("p_good"), (F.col("tails")[1] >= 0.5).alias("selected")
    )
