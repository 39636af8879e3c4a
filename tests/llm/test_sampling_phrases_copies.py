"""Target sampling, phrase mining and exact copies against plain Python versions. All texts are
made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_refinery.llm import bit_filter, collocations, exact_copies, hashing, target_sample

DOC = "doc_id long, text string, lang string, row int, weight string, part int, mark string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    vocabulary = ["the", "of", "New", "york", "é1", "漢字", "x" * 90, *("".join(rng.choices("abcd", k=rng.randint(1, 4))) for _ in range(60))]
    joints = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "-", "\x0b", "\x00"]
    write = lambda n: "".join(rng.choice(vocabulary) + rng.choice(joints) for _ in range(n))
    texts = [None, "", " \n", "One", "one ", "new york", *(write(rng.randint(1, 120)) for _ in range(150)), write(150_000)]
    return [*texts, *(t and t.replace(" ", "\t ") for t in texts[:60]), *["New York of the "] * 30]


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, (None, "en", "de")[i % 3], 1, "clash", 2, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None)], DOC).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def runs(text: str | None) -> tuple[int, list[int]]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def test_target_sample_matches_direct_sums(spark, texts, docs, no_docs):
    goal = ["New York, new york!", "the the the", None, ""]
    target = spark.createDataFrame([(t,) for t in goal], "text string")
    found = {i: runs(t) for i, t in enumerate(texts)}
    here, there = Counter(b for _, f in found.values() for b in f), Counter(b for t in goal for b in runs(t)[1])
    s, t = here.total() + 10000, there.total() + 10000
    gain = [math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t))) for b in range(10000)]
    score = {}
    for i, (_, features) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score[i] = sum(gain[b] for b in features) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    order = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-score[i], i))
    rank = {i: k for k, i in enumerate(order[: 30 * len(order) // 100], 1)}
    want = {(i, len(f), sum(gain[b] for b in f), score[i], rank.get(i)) for i, (_, f) in found.items()}
    assert {tuple(r) for r in target_sample.sample_like_target(docs, target, percent=30).collect()} == want
    assert target_sample.sample_like_target(no_docs, target).count() == 0
    unlike = target_sample.sample_like_target(docs, target.limit(0)).where("n_features = 0")
    assert {r.weight for r in unlike.collect()} == {0}


def test_repeated_rows_are_sampled_by_themselves(spark):
    frame = spark.createDataFrame([(7, "a " * 30)] * 4, "doc_id long, text string")
    found = target_sample.sample_like_target(frame, frame, percent=50).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 0, 1, 2]


def test_gain_planes_equal_plain_sums():
    rng = np.random.default_rng(1)
    gains = rng.integers(-9000, 9000, target_sample.BUCKETS)
    row, bucket = np.sort(rng.integers(0, 7, 5000)), rng.integers(0, 60, 5000) * 166
    want = np.bincount(row, weights=gains[bucket], minlength=8).astype(int)
    assert (target_sample.GainPlanes(gains).weigh(row, bucket, 8) == want).all()


def plain_collocations(texts: list, least: int, most: int) -> set:
    counts, total = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = ("und", "en", "de")[i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            counts[lang].update(tuple(found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    want = set()
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * c[p[i : i + n]]}
        rows = []
        for p in phrases.keys() - inside:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        want |= {(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)}
    return want


@pytest.mark.parametrize("bits", [64, 11])
def test_collocations_match_direct_counts(texts, docs, no_docs, bits):
    """With fingerprints of 11 bits most phrases share theirs with others, and are told apart by text."""
    want = plain_collocations(texts, 12, 500)
    assert len(want) > 300
    assert {tuple(r) for r in collocations.collocations(docs, 12, most=500, bits=bits).collect()} == want
    if bits == 64:
        assert collocations.collocations(no_docs).count() == 0


def test_phrases_in_capitals_have_the_same_fingerprint_and_check():
    raw = np.frombuffer(b"New YORK. new york", np.uint8)
    piece = collocations.Piece(raw, np.array([0, 9, 18]), 18, np.zeros(2, np.uint64), 64)
    at = piece.phrases(2)[0]
    assert at.tolist() == [0, 2]
    assert len(set(piece.marks(at, 2).tolist())) == len(set(piece.checks(at, 2).tolist())) == 1


def test_exact_copies_match_direct_grouping(texts, docs, no_docs):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {
        (i, min(rows)[1], len(rows), i == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, rows in groups.items() for _, i in rows
    }
    for seen in (F.col("doc_id") % 2 == 0, F.lit(False), F.lit(True), F.lit(None).cast("boolean")):
        assert {tuple(r) for r in exact_copies.exact_copies(docs, seen).collect()} == want
    assert exact_copies.exact_copies(no_docs, F.lit(True)).count() == 0


def test_one_of_repeated_rows_is_kept(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab"), (1, "c")], "doc_id long, text string")
    found = exact_copies.exact_copies(frame, F.lit(False)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [(1, 1, 1, True), (1, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)]


def test_perfect_hash_fills_every_slot_once():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(6000)), np.uint8).reshape(-1, 32)
    known = exact_copies.PerfectHash.of(digests[:5000])
    assert sorted(known.find(digests[:5000]).tolist()) == list(range(5000))
    assert known.find(digests[5000:]).max() < 5000
    assert len(exact_copies.PerfectHash.of(digests[:0]).find(digests[:3])) == 3


def test_long_texts_come_in_whole_pieces():
    text = np.frombuffer(("ab,  c " * 200_000).encode(), np.uint8)
    bounds, seen = np.array([0, len(text)]), 0
    for _, edges, after in hashing.pieces(text, bounds, hashing.NOT_ALPHANUMERIC, 3):
        start = hashing.words(text, edges, hashing.NOT_ALPHANUMERIC)[1]
        own = int(np.searchsorted(start, after))
        assert len(start) == own + 2 or after == len(text)
        seen += own
    assert seen == 400_000


def test_bit_filter_knows_its_numbers(spark):
    bits = bit_filter.BitFilter.of(spark.range(0, 3_000_000, 1000))
    assert bits.may_have(np.arange(0, 3_000_000, 1000)).all()
    assert bits.may_have(np.arange(1, 3_000_000, 1000)).mean() < 0.2
    assert not bit_filter.BitFilter.of(spark.range(0)).may_have(np.arange(10)).any()
