"""Score texts by how likely a language model, trained on the corpus itself, finds them."""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.llm.hashing import mix, slices, text_buffer, words
from retail_refinery.llm.storage import checkpointed

#: The network's tokens: 0 is the end of a text, the next ``ENDINGS`` stand for all rare words by
#: their last two letters, and every frequent word has one of its own, in order of frequency.
ENDINGS = 32
FIRST_WORD = 1 + ENDINGS
#: Frequent words for each unit of the cube root of the number of training tokens.
WORDS_PER_ROOT = 32
#: Most frequent words whose counts every task holds at least; the counts of others are joined.
HELD_WORDS = 1 << 17
#: Training tokens that one task learns from, for each token of the network. So what the tasks
#: hand back stays a fixed share of the text, and each sees enough of it.
LEARNT_PER_TOKEN = 512
#: Tokens of one step of learning.
STEP = 4096


def text_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row ranges of a text column with their words' hashes, tokens by ending, and row bounds."""
    raw, bounds = text_buffer(column)
    for a, b in slices(bounds):
        hashed, start, end, first = words(raw, bounds[a : b + 1])
        last = raw[end - 1].astype(np.uint64) | np.uint64(32)
        before = np.where(end - 2 >= start, raw[np.maximum(end - 2, 0)] | 32, 0).astype(np.uint64)
        ending = (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)
        yield a, b, hashed.view(np.int64), 1 + ending, first


class Words:
    """Counts of the most frequent words, and the network's token of every word."""

    def __init__(self, word: np.ndarray, count: np.ndarray, own: int) -> None:
        """``word`` in descending order of ``count``; the first ``own`` are tokens."""
        order = np.argsort(word)
        self.word, self.count = word[order], count[order]
        self.token = np.where(order < own, FIRST_WORD + order, 0)

    def look_up(self, word: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count (0 if it is not held) and token."""
        if not len(self.word):
            return np.zeros(len(word), np.int64), ending
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        held = self.word[at] == word
        token = np.where(held, self.token[at], 0)
        return np.where(held, self.count[at], 0), np.where(token > 0, token, ending)


def with_ends(tokens: np.ndarray, first: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with an end after each text, the ``context`` tokens before each (nearest
    first; ends before a text), and each token's row."""
    rows = len(first) - 1
    token = np.insert(tokens, first[1:], 0)
    row = np.repeat(np.arange(rows), np.diff(first) + 1)
    place = np.arange(len(token)) - (first[:-1] + np.arange(rows))[row]
    before = np.zeros((len(token), context), np.int64)
    for k in range(1, context + 1):
        before[k:, k - 1] = np.where(place[k:] >= k, token[:-k], 0)
    return token, before, row


class LogBilinearModel:
    """P(token | tokens before it): the context is a weighted sum of embeddings, and a token scores
    by its product with the context's, plus a bias.

    Tokens are in groups of about the square root of their number. A group is chosen first, then a
    token within it, so that exact normalisation needs two small sums instead of one over all.
    ``inward`` has the embedding of each token as context, then the weights of each place before a
    token. ``outward`` has embedding and bias of each token, then of each group. Untrained, the
    model gives each token its share of ``count``.
    """

    def __init__(self, count: np.ndarray, size: int = 16, context: int = 3, seed: int = 11) -> None:
        self.context, self.tokens = context, len(count)
        self.width = int(np.ceil(np.sqrt(self.tokens)))
        self.groups = -(-self.tokens // self.width)
        self.upto = np.concatenate([[0.0], np.cumsum(count + 1.0)])
        self.edges = self.upto[np.minimum(np.arange(self.groups + 1) * self.width, self.tokens)]
        share = np.diff(self.edges)
        in_group = (count + 1.0) / np.repeat(share, self.width)[: self.tokens]
        self.log_share = np.log(np.concatenate([in_group, share / self.upto[-1]])).astype(np.float32)
        places = np.repeat(1 / np.arange(1, context + 1)[:, None], size, axis=1)
        self.inward = np.concatenate([np.random.default_rng(seed).normal(0, 0.3, (self.tokens, size)), places]).astype(np.float32)
        self.outward = np.zeros((self.tokens + self.groups, size + 1), np.float32)
        self.outward[:, -1] = self.log_share

    def hidden(self, before: np.ndarray) -> np.ndarray:
        """The contexts' embeddings, and a 1 for the bias."""
        found = np.ones((len(before), self.outward.shape[1]), np.float32)
        found[:, :-1] = sum(self.inward.take(before[:, k], axis=0) * self.inward[self.tokens + k] for k in range(self.context))
        return found

    def learn(self, token: np.ndarray, before: np.ndarray, rng: np.random.Generator, squares: list[np.ndarray], noise: int = 32, near: int = 1) -> None:
        """One step of noise-contrastive estimation: tell the true groups from ``noise`` groups, and the
        true tokens from ``near`` tokens of their groups, all drawn by frequency. ``squares``
        are sums of squared gradients of both arrays, which slow the steps of each parameter."""
        n, group = len(token), token // self.width
        hidden = self.hidden(before)
        drawn = np.searchsorted(self.edges, rng.random(noise) * self.upto[-1], side="right") - 1
        low, high = self.edges[group], self.edges[group + 1]
        others = np.searchsorted(self.upto, low + rng.random((near, n)) * (high - low), side="right") - 1
        others = np.clip(others, group * self.width, np.minimum((group + 1) * self.width, self.tokens) - 1)
        back = np.zeros_like(hidden)
        rows, gradients = [], []
        for k, tried in enumerate([token, *others, self.tokens + group]):
            target = self.outward.take(tried, axis=0)
            expected = self.log_share.take(tried) + np.float32(np.log(near if k <= near else noise))
            error = 1 / (1 + np.exp(expected - np.einsum("nd,nd->n", target, hidden)))
            if k in (0, near + 1):
                error -= 1
            back += error[:, None] * target
            rows.append(tried)
            gradients.append(error[:, None] * hidden)
        shared = self.outward[self.tokens + drawn]
        wrong = 1 / (1 + np.exp(self.log_share[self.tokens + drawn] + np.float32(np.log(noise)) - hidden @ shared.T))
        back = (back + wrong @ shared)[:, :-1]
        rows.append(self.tokens + drawn)
        gradients.append(wrong.T @ hidden)
        places = self.inward[self.tokens :].copy()
        weights = [(back * self.inward.take(before[:, k], axis=0)).sum(axis=0) / n for k in range(self.context)]
        _step(self.outward, squares[1], np.concatenate(rows), np.concatenate(gradients))
        rows = [*before.T, self.tokens + np.arange(self.context)]
        _step(self.inward, squares[0], np.concatenate(rows), np.concatenate([*(back * p for p in places), np.stack(weights)]))

    def packed(self) -> np.ndarray:
        """All parameters as one row for each token, group and place."""
        size, rows = self.inward.shape[1], len(self.outward)
        found = np.zeros((rows + self.context, 2 * size + 1), np.float32)
        found[: self.tokens, :size], found[rows:, :size] = self.inward[: self.tokens], self.inward[self.tokens :]
        found[:rows, size:] = self.outward
        return found

    def unpack(self, packed: np.ndarray) -> None:
        """Take over parameters as ``packed`` gives them."""
        size, rows = self.inward.shape[1], len(self.outward)
        self.inward = np.concatenate([packed[: self.tokens, :size], packed[rows:, :size]])
        self.outward = packed[:rows, size:].copy()

    def log_probabilities(self, token: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 P(token | before) of each token, normalised over all tokens."""
        found = np.zeros(len(token))
        for a in range(0, len(token), 1 << 16):
            group = token[a : a + (1 << 16)] // self.width
            order = np.argsort(group, kind="stable")
            chosen, group = token[a + order], group[order]
            hidden = self.hidden(before[a + order])
            logs = _log_softmax(hidden, self.outward[self.tokens :], group)
            edges = np.searchsorted(group, np.arange(self.groups + 1))
            for g in np.flatnonzero(np.diff(edges)):
                at, first = slice(edges[g], edges[g + 1]), g * self.width
                logs[at] += _log_softmax(hidden[at], self.outward[first : min(first + self.width, self.tokens)], chosen[at] - first)
            found[a + order] = logs
        return found / np.log(10)


def _step(values: np.ndarray, squares: np.ndarray, row: np.ndarray, gradient: np.ndarray, rate: float = 0.2) -> None:
    """Move the given rows against their gradients, which are added up for repeated rows."""
    order = np.argsort(row)
    row = row[order]
    starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    total, row = np.add.reduceat(gradient.take(order, axis=0), starts, axis=0), row[starts]
    seen = squares.take(row, axis=0) + total * total
    squares[row] = seen
    values[row] -= np.float32(rate) * total / np.sqrt(seen)


def _log_softmax(hidden: np.ndarray, target: np.ndarray, chosen: np.ndarray, block: int = 1024) -> np.ndarray:
    """Log of the chosen targets' shares, in blocks of rows that stay in a core's cache."""
    picked = np.einsum("nd,nd->n", hidden, target.take(chosen, axis=0))
    total, ones, across = np.empty(len(hidden), np.float32), np.ones(len(target), np.float32), np.ascontiguousarray(target.T)
    with np.errstate(over="ignore"):
        for a in range(0, len(hidden), block):
            score = hidden[a : a + block] @ across
            total[a : a + block] = np.exp(score, out=score) @ ones
    usual = np.isfinite(total) & (total > 0)
    logs = np.log(total, where=usual, out=np.zeros_like(total))
    for row in np.flatnonzero(~usual):  # scores beyond what exp can take
        score = target @ hidden[row]
        logs[row] = score.max() + np.log(np.exp(score - score.max()).sum())
    return picked - logs


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(w, e) for _, _, w, e, _ in text_words(batch.column("text"))]
        if found:
            word, at, count = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
            ending = np.concatenate([e for _, e in found])[at]
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending), pa.array(count)], ["word", "ending", "n"])


def _learn(held: Words, model: LogBilinearModel):
    """Go through a task's texts once, and return the parameters of all tokens in them, times how
    often each was seen."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, rng = copy.deepcopy(model), np.random.default_rng(11)
        squares = [np.ones_like(learner.inward), np.ones_like(learner.outward)]
        seen = np.zeros(learner.tokens)
        for batch in batches:
            for _, _, word, ending, first in text_words(batch.column("text")):
                token, before, _ = with_ends(held.look_up(word, ending)[1], first, learner.context)
                for at in range(0, len(token), STEP):
                    learner.learn(token[at : at + STEP], before[at : at + STEP], rng, squares)
                seen += np.bincount(token, minlength=learner.tokens)
        of_groups = np.add.reduceat(seen, np.arange(0, learner.tokens, learner.width))
        weight = np.concatenate([seen, of_groups, np.repeat(seen.sum(), learner.context)])
        row = np.flatnonzero(weight)
        values = learner.packed()[row] * weight[row, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(weight[row]), *(pa.array(v) for v in values.T.astype(np.float64))], ["row", "weight", *(f"p{i}" for i in range(values.shape[1]))]
        )

    return learn


def train(training: DataFrame, held: Words, count: np.ndarray) -> LogBilinearModel:
    """A model that tasks learn side by side, each from its own part of all texts, averaged by how
    often each saw a token. ``count`` has the training tokens of each kind."""
    model = LogBilinearModel(count)
    packed = model.packed()
    learners = max(1, int(count.sum()) // (LEARNT_PER_TOKEN * len(count)))
    names = [f"p{i}" for i in range(packed.shape[1])]
    fields = ", ".join(["row long", "weight double", *(f"{p} double" for p in names)])
    learnt = training.coalesce(learners).mapInArrow(_learn(held, model), fields)
    means = learnt.groupBy("row").agg(*((F.sum(p) / F.sum("weight")).alias(p) for p in names)).toArrow()
    if len(means):
        packed[means["row"].to_numpy()] = np.stack([means[p].to_numpy() for p in names], axis=1)
        model.unpack(packed)
    return model


def _score(held: Words, model: LogBilinearModel, within: np.ndarray, ends: int):
    """``within``: for each token the log10 of what counts of its words are divided by."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, word, ending, first in text_words(batch.column("text")):
                count, tokens = held.look_up(word, ending)
                token, before, row = with_ends(tokens, first, model.context)
                word_row, log = np.repeat(np.arange(b - a), np.diff(first)), np.log10(count + 1.0)
                of_model = np.bincount(row, weights=model.log_probabilities(token, before) - within[token], minlength=b - a)
                of_model += np.bincount(word_row, weights=np.where(tokens < FIRST_WORD, log, 0), minlength=b - a)
                logs = np.bincount(word_row, weights=log, minlength=b - a) + np.log10(ends + 1.0)
                known = np.bincount(word_row[count > 0], minlength=b - a) + (ends > 0)
                rare = count == 0
                edges = np.concatenate([[0], np.cumsum(rare)])[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[a:b], batch.column("held_out")[a:b], pa.array(np.diff(first) + 1), pa.array(known.astype(np.int64)),
                        pa.array(logs), pa.array(of_model), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(word[rare])),
                    ],
                    ["doc_id", "held_out", "n_tokens", "known", "logs", "of_model", "rare"],
                )

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log-probability of every whole text under a model of the texts that are not held out.

    A word is anything but white space, with A-Z in lower case; the end of a text counts as one
    more. A log-bilinear network gives each frequent word's probability after the three before it.
    All other words share tokens by their last letters, and the word follows from its token by its
    smoothed count, with one unseen word in each. All of this is normalised. The network learns from
    all texts not held out, and its vocabulary grows with the cube root of their length. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word counts alone) and ``score``.
    A null or empty text is its end alone. Repeated rows and ids are scored, and learnt from, row
    by row. Rows without doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = texts.where(~F.col("held_out")).select("text")
    counts = (
        training.mapInArrow(_count_words, "word long, ending long, n long")
        .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
        .transform(checkpointed)
    )
    ends = training.count()
    rare_totals = np.zeros((2, FIRST_WORD))  # words, and distinct words, by ending
    for ending, n, distinct in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        rare_totals[:, ending] = n, distinct
    n_words, distinct_words = rare_totals.sum(axis=1)
    train_tokens = int(n_words) + ends
    own = min(int(distinct_words), int(WORDS_PER_ROOT * np.cbrt(train_tokens)))
    most = counts.orderBy(F.desc("n"), "word").limit(max(HELD_WORDS, own)).toArrow()
    word, ending, count = (most[c].to_numpy() for c in ("word", "ending", "n"))
    held = Words(word, count, own)
    np.subtract.at(rare_totals, (slice(None), ending[:own]), np.stack([count[:own], np.ones(own)]))
    within = np.concatenate([[0], np.log10(rare_totals.sum(axis=0) + 1)[1:], np.zeros(own)])
    model = train(training, held, np.concatenate([[ends], rare_totals[0, 1:], count[:own]]))
    fields = "doc_id long, held_out boolean, n_tokens long, known long, logs double, of_model double, rare array<long>"
    scored = texts.mapInArrow(_score(held, model, within, ends), fields)
    scored = scored.withColumn("row", F.monotonically_increasing_id()).transform(checkpointed)
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    divisor = float(np.log10(train_tokens + distinct_words + (ends > 0) + 1))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * divisor).alias("base_score"),
        (F.col("of_model") + rare_logs).alias("score"),
    )


def text_likelihood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), held_out)
