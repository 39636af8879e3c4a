"""Corpus operators on small rows made up for the tests, against plain Python versions.

All texts, conversations and credentials here are invented."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_refinery.llm import (
    chat_format,
    decontamination,
    language_id,
    nearest_vectors,
    quality_model,
    secret_scan,
    sharding,
    similar_documents,
    text_likelihood,
    token_codec,
)

DOC = "doc_id long, text string, lang string, set_id string, rank int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Near copies at many distances, repeated rows, tiny, empty and very long texts, and null."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(3000)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "a b c d", "x" * 5000, "ÉÉ é b"]
    for length in (5, 8, 12, 30, 90, 400):
        base = [rng.choice(vocabulary) for _ in range(length)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(min(changes, length)):
                copy[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return [*texts, " ".join(rng.choice(vocabulary) for _ in range(20_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], DOC).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def shingle_set(text: str | None, width: int) -> set:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 70)])
def test_similar_documents_match_all_pairs(docs, no_docs, width, percent):
    sets = {i: shingle_set(t, width) for i, t in enumerate(made_up_texts())}
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    found = similar_documents.similar_documents(docs, width, percent).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), root[i], links[i]) for i, s in sets.items()]
    assert similar_documents.similar_documents(no_docs).count() == 0


def test_shards_keep_equal_texts_together_and_are_even(docs, no_docs):
    rows = sharding.shard_documents(docs, 3).collect()
    texts = made_up_texts()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode()) + 16 for i, t in enumerate(texts)}
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r.doc_id], r.shard) == r.shard
    assert sharding.shard_documents(no_docs, 3).count() == 0


def one_by_one(sizes: list[int], shards: int) -> tuple[list[int], Counter]:
    loads, placed = [0] * shards, Counter()
    for size in sorted(sizes, reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        placed[size, shard] += 1
    return loads, placed


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_sizes_are_scheduled_as_one_by_one(shards):
    for seed in range(30):
        rng = random.Random(seed)
        sizes = [s for s in rng.sample(range(16, 3000), 12) for _ in range(rng.choice([1, 2, 45, 700]))]
        placed = sharding.longest_first(Counter(sizes).items(), shards)
        assert Counter({(size, i): n for size, taken in placed.items() for i, n in enumerate(taken) if n}) == one_by_one(sizes, shards)[1]


def test_shards_have_the_loads_of_the_schedule(spark):
    # Made-up texts: many of one size, some copies, and one text that is a third of all rows.
    texts = [f"{i:04d}" * 5 for i in range(900)] + ["y" * (i % 50) for i in range(300)] + ["hot"] * 600
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    loads = Counter()
    for r in sharding.shard_documents(frame, 4).collect():
        loads[r.shard] += r.size
    groups = Counter()
    for text in texts:
        groups[text] += len(text) + 16
    assert sorted(loads.values()) == sorted(one_by_one(list(groups.values()), 4)[0])


def test_token_ids_equal_the_tokenizers_library(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(2)
    runs = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("th", "é漢a", " \n", "a1!", "0123") for n in (9, 1025, 7000)]
    for text in [*runs, "a<|endoftext|>b", "x" * 3000 + "<|endoftext|>" + " " * 3000 + "y"]:
        ids = token_codec.codec(path).encode(text)
        assert ids == plain.encode(text, add_special_tokens=False).ids
        assert token_codec.codec(path).decode(ids) == text
    decoded = token_codec.decode_documents(token_codec.encode_documents(docs, path), path)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(made_up_texts())}
    assert token_codec.encode_documents(no_docs, path).count() == 0


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for the test.
    key, digits = "AKIA" + "Q7" * 8, "0f3a" * 6
    odd = "zX9qL2mT7vB4nK8wR1cY5hJ3"
    text = f'é Password = "abc123" {key} {digits} token=ab {odd} 2021-03-04-a-long-page-name 123e4567-e89b-12d3-a456-426614174000'
    frame = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "no secret: here " * 5000)], "doc_id long, text string")
    found = {r[0]: r[1] for r in frame.select("doc_id", secret_scan.find_secrets(F.col("text"))).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1]] == [
        ("assign", 'Password = "abc123'), ("access", key), ("hex", digits), ("entropy", odd),
    ]
    assert not found[2] and not found[3] and not found[4]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(frame).collect()}
    assert masked[1].startswith('é [secret]" [secret] [secret] token=ab [secret] 2021') and masked[2] is None


def test_entropy_of_sliding_windows_equals_direct_count():
    rng = random.Random(4)
    text = "".join(rng.choice("aabbccddeeff0123456789") for _ in range(200))
    entropy = lambda w: -sum(w.count(c) / len(w) * math.log2(w.count(c) / len(w)) for c in set(w))
    good = [i for i in range(len(text) - 19) if entropy(text[i : i + 20]) >= 3.2]
    assert secret_scan.random_span(text, 3.2) == (good[0], good[-1] + 20)


def test_likelihood_counts_and_normalised_model(docs, no_docs):
    texts = {i: [*WORD.findall("".join(c.lower() if c.isascii() else c for c in t or "")), None] for i, t in enumerate(made_up_texts())}
    seen = [w for i, t in texts.items() if i % 4 for w in t]
    distinct = len(set(seen))
    for row in text_likelihood.score_texts(docs, F.col("doc_id") % 4 == 0).collect():
        words = texts[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(words), len(seen))
        if len(words) < 1000:
            assert row.n_known == sum(w in seen for w in words)
            assert row.base_score == pytest.approx(sum(math.log10((seen.count(w) + 1) / (len(seen) + distinct + 1)) for w in words))
        assert row.score < 0
    assert text_likelihood.score_texts(no_docs, F.lit(False)).count() == 0


def test_likelihood_model_against_plain_loops():
    rng = np.random.default_rng(4)
    model = text_likelihood.LogBilinearModel(rng.integers(0, 50, 23), size=4)
    model.inward, model.outward = (rng.normal(0, 1, p.shape).astype(np.float32) for p in (model.inward, model.outward))
    before = rng.integers(0, 23, (6, model.context))
    every = np.stack([model.log_probabilities(np.full(6, t), before) for t in range(23)])
    assert np.allclose((10.0**every).sum(axis=0), 1, atol=1e-5)
    for row, words in enumerate(before):
        hidden = sum(model.inward[w] * model.inward[23 + k] for k, w in enumerate(words))
        score = [math.exp(float(hidden @ o[:-1] + o[-1])) for o in model.outward]
        for token in range(23):
            first = token // model.width * model.width
            share = score[token] / sum(score[first : min(first + model.width, 23)])
            group = score[23 + token // model.width] / sum(score[23:])
            assert 10.0 ** every[token, row] == pytest.approx(share * group, rel=1e-4)
    packed = model.packed()
    copied = text_likelihood.LogBilinearModel(np.zeros(23), size=4)
    copied.unpack(packed)
    assert np.array_equal(copied.packed(), packed)
    assert np.array_equal(copied.inward, model.inward)


def test_likelihood_depends_on_the_order_of_words(spark):
    # made-up language in which every word is followed by one of three others
    rng = random.Random(8)
    rows = []
    for i in range(300):
        word, text = rng.randrange(200), []
        for _ in range(3000):
            word = (word * 7 + rng.randrange(3)) % 200
            text.append(f"w{word}")
        rows.append((i, " ".join(text)))
    shuffled = rows[0][1].split()
    rng.shuffle(shuffled)
    frame = spark.createDataFrame([*rows, (1000, " ".join(shuffled))], "doc_id long, text string")
    found = {r.doc_id: r for r in text_likelihood.score_texts(frame, F.col("doc_id").isin(0, 1000)).collect()}
    assert found[0].base_score == pytest.approx(found[1000].base_score)
    assert found[0].score > found[1000].score + 0.3 * found[0].n_tokens
    assert found[0].score > found[0].base_score + 0.3 * found[0].n_tokens


def test_language_of_unseen_texts(spark, no_docs):
    rng = random.Random(1)
    syllables = {"aa": ["the", "ing", "wh", "on"], "bb": ["sch", "ung", "zu", "ö"]}
    write = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, write(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    network = language_id.learn_languages(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    unseen = [(i, write(lang, n), lang) for i, (lang, n) in enumerate(itertools.product(["aa", "bb"], [10, 2000]))]
    unseen += [(10, None, "und"), (11, "", "und"), (12, "12 !?", "und")]
    frame = spark.createDataFrame(unseen, "doc_id long, text string, lang string")
    found = frame.select("lang", language_id.identify_language(F.col("text"), network).alias("found")).collect()
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in found)
    unlearned = language_id.learn_languages(no_docs)
    assert {r[0].lang for r in frame.select(language_id.identify_language(F.col("text"), unlearned)).collect()} == {"und"}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(0, 0.3, (150, 6)), 2, axis=0)  # every vector twice, for ties
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")], 1), (903, [float("inf")], 1), (None, [1.0], 1)]
    frame = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>, score int")
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = nearest_vectors.nearest_vectors(frame, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == want
    assert nearest_vectors.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_benchmark_items_inside_long_documents(spark, docs, no_docs):
    long_text = made_up_texts()[-1].split()
    item = " ".join(long_text[9000:9040])
    items = [(1, item.upper() + "!"), (2, " ".join(long_text[:20] + ["zz"] * 20)), (3, None), (4, ""), (5, "two, words"), (None, item), (1, item)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(len(made_up_texts()) - 1, 1), (5, 5)}
    assert decontamination.contaminated_documents(no_docs, benchmark).count() == 0
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    # Chat turns made up for the test.
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), (None, None)]
    rows = [(c, i, *said[i]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (6, None, None, None), (None, 0, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(frame).collect()}
    assert set(found) == {2, 5, 6}
    assert found[2].text == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
        "<|im_start|>user\nbye <| im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def test_grades_of_unseen_texts(spark, no_docs):
    rng = random.Random(8)
    marks = [["awful"], ["%%%"], []]  # made-up signs of the grades
    plain = [f"w{i}" for i in range(200)]
    write = lambda grade: " ".join(rng.sample(plain, 30) + marks[grade] * 3)
    frame = spark.createDataFrame([(i, write(i % 3)) for i in range(900)] + [(900, None), (901, "")], "doc_id long, text string")
    grades = spark.createDataFrame([(i, i % 3) for i in range(600)] + [(900, None)], "doc_id long, grade int")
    model = quality_model.learn_grades(frame, grades, 3)
    found = {r.doc_id: r for r in quality_model.grade_documents(frame, model).collect()}
    right = [sum(t >= 0.5 for t in found[i].tails) == i % 3 for i in range(600, 900)]
    assert sum(right) >= 285 and len(found) == 902
    assert all(r.tails[0] >= r.tails[1] for r in found.values())
    assert quality_model.learn_grades(no_docs, grades, 3).thresholds.shape == (2,)


def test_rare_words_of_a_small_sample_get_weights(spark):
    rng = random.Random(9)
    plain = [f"w{i}" for i in range(200)]
    marks = {0: "vile", 1: "%%%", 2: "fine"}  # made-up signs of the grades; six documents have the first
    labelled = [0] * 6 + [1] * 30 + [2] * 60
    write = lambda grade: " ".join(rng.sample(plain, 20) + [marks[grade]] * 3)
    rows = [(i, write(g)) for i, g in enumerate([*labelled, *[0, 2] * 20])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality_model.learn_grades(frame, spark.createDataFrame(list(enumerate(labelled)), "doc_id long, grade int"), 3)
    clean = {r.doc_id: r.tails[0] for r in quality_model.grade_documents(frame, model).collect()}
    unseen = range(len(labelled), len(rows))
    assert max(clean[i] for i in unseen[::2]) < min(clean[i] for i in unseen[1::2])


def test_every_grade_is_sampled_by_itself(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(quality_model, "SAMPLE_DOCUMENTS", 50)
    monkeypatch.setattr(quality_model.OrdinalModel, "fit", lambda self, place, weight, row, grades: taken.extend(grades.tolist()))
    frame = spark.range(2000).selectExpr("id as doc_id", "'some text' as text", "cast(if(id < 40, 0, 1) as int) as grade")
    quality_model.learn_grades(frame.drop("grade"), frame.drop("text"), 2)
    assert taken.count(0) == 40 and 20 < taken.count(1) < 90


def test_secrets_beside_known_ones_are_found():
    # Credentials made up for the test.
    digits, key, odd = "0f3a" * 10, "AKIA" + "Q7" * 8, "zX9qL2mT7vB4nK8wR1cY5hJ3"
    for text, kind in ((f"commit/{digits}/{odd}", 2), (f"{key}/{odd}", 1)):
        found = secret_scan.find_spans(text)
        assert [k for _, k, _ in found] == [kind, 3] and text[found[1][0] : found[1][2]].endswith(odd)
        assert odd not in secret_scan.mask_text(text)


def test_secrets_beside_harmless_words_are_found():
    # Credentials made up for the test.
    odd, uuid = "zX9qL2mT7vB4nK8wR1cY5hJ3", "123e4567-e89b-12d3-a456-426614174000"
    for text in (f"api/example/{odd}", f"{odd}/0123456789", f"{uuid}/{odd}", f"{odd}-{uuid}", f"see xxxxxx_{odd}"):
        (start, kind, end), = secret_scan.find_spans(text)
        assert kind == 3 and odd in text[start:end] and uuid[:20] not in text[start:end] and uuid[-20:] not in text[start:end]
    for text in (uuid, f"{uuid}/{uuid}", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "docs/example/2021-03-04/page", "k3y-xxxx-xxxx-xxxx-xxxx"):
        assert not secret_scan.find_spans(text)


def test_no_text_at_all_has_no_secrets(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(secret_scan.find_secrets(F.col("text"))).count() == secret_scan.mask_secrets(none).count() == 0


def test_short_benchmark_items_inside_longer_documents(spark):
    texts = ["so the Quick, fox ran; the quick fox won", "the quick brown fox", "quick", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "quick fox"), (2, "Brown!"), (3, "the quick brown fox")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 1), (1, 2, 1, 1), (1, 3, 1, 1)]


@pytest.mark.parametrize(("small", "large", "percent"), [(7, 10, 70), (50, 63, 79)])
def test_linked_sets_two_size_bands_apart_share_signatures(small, large, percent):
    for seed in range(20):
        values = np.random.default_rng(seed).integers(0, 1 << 63, large).astype(np.uint64)
        both = np.concatenate([np.sort(values[:small]), np.sort(values)])
        signature, row, least = similar_documents.range_signatures(both, np.array([0, small, small + large]), percent)
        assert len(np.intersect1d(signature[row == 0], signature[row == 1])) >= least.max()
