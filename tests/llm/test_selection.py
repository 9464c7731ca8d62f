"""Resampling, mixing and hard negatives against brute force, on small tables made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliverlens.llm import hard_negatives, mixing, resampling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FEATURE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, source string, n_features string, size string, name string, weight string, rank string"


def made_up(seed: int, n: int, words: str) -> list[str | None]:
    """Made-up texts: null, empty, without words, with very long and non-ASCII words, repeated, and prose."""
    rng = random.Random(seed)
    prose = lambda k: " ".join(rng.choice(words.split()) + rng.choice(["", ",", "-x", "\n"]) for _ in range(k))
    odd = [None, "", " \t\n", "!!! ...", "One", "ß" * 3000 + " é1", "日本語、テスト x", prose(4000)]
    return odd + [prose(30)] * 5 + [prose(rng.randint(1, 60)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    texts = made_up(1, 150, "the The a of river stone CODE def return 12 ümlaut zork")
    return [(i, text, (None, "b", "a", "a", "a", "é")[i % 6]) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "u", "v", "x", "y", "z") for r in rows], DOCS).repartition(3)


def hashed_features(text: str | None) -> tuple[int, list[int]]:
    words = FEATURE_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_brute_force(spark, docs, rows):
    wanted = made_up(2, 20, "def return CODE stone")
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    features = {i: hashed_features(text) for i, text, _ in rows}
    held, aimed = Counter(b for _, f in features.values() for b in f), Counter(b for t in wanted for b in hashed_features(t)[1])
    every, all_aimed = sum(held.values()) + 10_000, sum(aimed.values()) + 10_000
    gain = [math.floor(1000 * math.log((aimed[b] + 1) * every / ((held[b] + 1) * all_aimed))) for b in range(10_000)]
    expected = {}
    for i, (_, f) in features.items():
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        expected[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i in expected if features[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(fit[: 25 * len(fit) // 100], 1):
        expected[i][3] = rank
    found = resampling.ranked_documents(docs, target).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected
    kept = resampling.resample(docs, target)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.n_features for r in kept.collect()} == {i: "u" for i in expected if expected[i][3]}


def test_resampling_of_odd_tables(spark, docs):
    nothing = docs.limit(0)
    assert resampling.resample(nothing, nothing).count() == 0
    ranked = resampling.ranked_documents(docs, nothing).collect()
    assert len(ranked) == docs.count() and all(r.weight <= 0 or r.n_features for r in ranked)
    text = "a b c d e f g h i j k l m n o p q r s t"
    unnamed = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text)], "doc_id bigint, text string")
    assert sorted(r["rank"] for r in resampling.ranked_documents(unnamed, docs, percent=100).collect()) == [1, 2, 3, 4]


def test_crcs_of_short_and_long_stretches():
    data = np.random.default_rng(0).integers(0, 256, 5000).astype(np.uint8)
    starts = np.arange(4000)
    lengths = np.where(starts < 3000, starts % 3, starts - 3000)
    assert resampling.crcs(data, starts, lengths).tolist() == [zlib.crc32(data[a : a + n]) for a, n in zip(starts, lengths)]


def targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Deals the budget out again and again until no source is above its limit."""
    given, left, free = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and free:
        total = sum(weights[s] for s in free)
        part, left = left / total, 0.0
        for s in sorted(free, key=str):
            given[s] += part * weights[s]
            if given[s] >= most * sizes[s]:
                left += given[s] - most * sizes[s]
                given[s] = most * sizes[s]
                free.discard(s)
    return given


def test_mixture_meets_its_targets(spark, docs, rows):
    size = {i: len(WORD.findall(text or "")) for i, text, _ in rows}
    source = {i: s for i, _, s in rows}
    held = Counter()
    for i in size:
        held[source[i]] += size[i]
    weights = {"a": 1, "b": 5, None: 2, "é": 1}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    mixed = mixing.mix(docs, table).cache()
    found = {r.document.doc_id: r for r in mixed.collect()}
    expected = targets(held, weights, 1.5, 2.0)
    taken = Counter()
    for i, r in found.items():
        taken[source[i]] += r.taken
        assert (r.size, r.source_size) == (size[i], held[source[i]]) and 0 <= r.taken <= 2 * size[i]
        assert r.target == pytest.approx(expected[source[i]]) and r.document["size"] == "v"
        assert r.taken >= size[i] * (r.target // r.source_size)
    assert set(found) == set(size) and all(abs(taken[s] - expected[s]) <= 0.5 for s in held)
    again = mixing.mix(docs.repartition(7), table)
    assert {r.document.doc_id: r.taken for r in again.collect()} == {i: r.taken for i, r in found.items()}
    texts = defaultdict(list)
    for r in mixing.copies(mixed).collect():
        texts[r.document.doc_id].append((r.copy, r.text))
    for i, text, _ in rows:
        words = [w for _, t in sorted(texts[i]) for w in WORD.findall(t)]
        assert words == (WORD.findall(text or "") * 2)[: found[i].taken]


def test_better_documents_are_drawn_first(spark):
    """Made-up rows of one word each: of 4,000, half have three times the quality of the others."""
    docs = spark.range(4000).selectExpr("id as doc_id", "'word' as text", "'s' as source", "1.0 + 2 * (id % 2) as quality")
    one = spark.createDataFrame([("s", 1)], "source string, weight int")
    mixed = mixing.mix(docs, one, share=0.1, quality=F.col("quality")).where("taken > 0")
    good, total = mixed.where("document.quality > 2").count(), mixed.count()
    assert total == 400 and 0.65 < good / total < 0.83
    assert mixing.mix(docs.limit(0), one).count() == 0


@pytest.mark.parametrize("block", [16, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    vectors = {}
    for i in range(240):
        v = centres[i % 6] + rng.normal(size=12) * rng.choice([0.05, 0.3, 1.0])
        vectors[i] = (int(rng.integers(3)), (np.round(v * rng.choice([0.2, 1.0, 5.0]) * 16) / 256).tolist())
    vectors |= {7: (None, [0.5]), 20: (1, None), 21: (1, [None] * 3), 22: (1, [float("nan"), 1.0]), 23: (1, [float("inf")]), 30: (2, [0.0] * 12), 40: (1, [0.5]), 41: (2, []), 50: vectors[60], 61: vectors[60]}
    listed = [(i, *row) for i, row in vectors.items()]
    table = spark.createDataFrame(listed + listed[50:70], "vec_id bigint, label int, embedding array<double>").repartition(4)
    whole = {i: (label, np.floor(256 * np.pad(v, (0, 12 - len(v)))).astype(int)) for i, (label, v) in vectors.items() if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        ranked = sorted((-int(v @ w), i) for i, (_, w) in whole.items() if i != a)
        for p, positive in [(-s, i) for s, i in ranked if whole[i][0] == label][:5]:
            fit = [(i, -s) for s, i in ranked if whole[i][0] != label and 80 * p <= -100 * s <= 100 * p][:5]
            expected |= {(a, positive, rank, i, p, s) for rank, (i, s) in enumerate(fit, 1)}
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
