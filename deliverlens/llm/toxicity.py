"""Toxicity of whole texts by FTRL-proximal logistic regression.

A text is the set of its hashed words, word pairs and skip-pairs (two
words with one between them), with punctuation and the case of A-Z
ignored.  ``fit`` learns a weight for each from labelled texts; the
per-coordinate learning rates of FTRL-proximal suit rare features, and its
L1 penalty leaves few weights other than zero, so the model is a small
table that travels to every task.

``fit`` takes at most ``sample_rows`` labelled texts, chosen by a hash of
their id, and deals them to tasks by ``SHARD_ROWS``.  Each task learns from its
share, the states are averaged feature by feature, and the next round starts
from the average.  The states stay in tables of the checkpoint folder; only the
final weights other than zero are collected.  Scoring reads every text once, without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from deliverlens.llm.text import LETTERS, blocks, distinct, mix, word_hashes, word_spans
from deliverlens.sources.sinks import scratch_dir

#: Labelled texts that one task learns from.
SHARD_ROWS = 4_000
ROUNDS = 4
#: A feature counts in a task if so many of its texts have it, however many texts there are.
LEAST_TEXTS = 3
#: Features are counted in so many ranges, as a power of 2.
RANGE_BITS = 4
#: The feature that every text has.
ALWAYS = np.uint64(0)


STATE = "feature bigint, z double, n double"


@dataclass(frozen=True)
class Rates:
    """Learning rate, its smoothing and the L1 and L2 penalties of FTRL-proximal."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))


@dataclass(frozen=True)
class Model:
    """Features with a weight other than zero, sorted, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text of a column."""
        out = np.zeros(len(column))
        size = max(1, len(self.features))
        for first, end, data, bounds in blocks(column):
            hashes, of_text = text_features(data, bounds)
            at = np.searchsorted(self.features, hashes) if len(self.features) else np.zeros(len(hashes), np.int64)
            at = np.minimum(at, size - 1)
            hit = self.features[at] == hashes if len(self.features) else np.zeros(len(hashes), bool)
            once = distinct(of_text[hit] * size + at[hit])
            out[first:end] = np.bincount(once // size, self.weights[once % size], end - first) if len(once) else 0.0
        return 1 / (1 + np.exp(-out))


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a run of texts, repeats included, and the text each belongs to."""
    starts, _, word_bounds = word_spans(data, bounds, LETTERS)
    words = word_hashes(data, starts, LETTERS)
    of_word = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))
    hashes, of_text = [np.full(len(bounds) - 1, ALWAYS), words], [np.arange(len(bounds) - 1), of_word]
    for gap in (1, 2):
        same = of_word[gap:] == of_word[:-gap]
        hashes.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        of_text.append(of_word[gap:][same])
    return np.concatenate(hashes), np.concatenate(of_text)


def common_features(texts: list[np.ndarray]) -> np.ndarray:
    """Features that ``LEAST_TEXTS`` or more of the texts have, sorted.

    ``texts`` holds the sorted distinct features of each.  They are counted
    by ranges of their hashes, so that the features of all texts are never
    copied at once.
    """
    edges = np.arange(1, 1 << RANGE_BITS, dtype=np.uint64) << np.uint64(64 - RANGE_BITS)
    cuts = np.array([[0, *np.searchsorted(x, edges), len(x)] for x in texts])
    common = []
    for first, end in zip(cuts.T, cuts.T[1:]):
        seen = np.concatenate([x[a:b] for x, a, b in zip(texts, first, end)])
        seen.sort()
        common.append(distinct(seen[LEAST_TEXTS - 1 :][seen[LEAST_TEXTS - 1 :] == seen[: len(seen) - LEAST_TEXTS + 1]]))
    return np.concatenate(common)


def learn(texts: list[np.ndarray], labels: np.ndarray, z: np.ndarray, n: np.ndarray, rates: Rates) -> None:
    """One pass of FTRL-proximal over texts given as arrays of feature numbers; changes ``z`` and ``n``."""
    for features, label in zip(texts, labels):
        zs, ns = z[features], n[features]
        w = rates.weights(zs, ns)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        z[features] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / rates.alpha * w
        n[features] = ns + g * g


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 20_000, rates: Rates = Rates()) -> Model:
    """Learn ``label`` (0 or 1) of ``labels`` (``doc_id``, ``label``) from the texts of ``docs``.

    Rows with a null label or id are left out, null texts count as empty,
    and without labelled rows every text scores 0.5.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample_rows)
    )
    saved = scratch_dir(spark, "labelled")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(saved)
    sample = spark.read.parquet(saved)
    shards = -(-sample.count() // SHARD_ROWS) or 1
    sample = sample.withColumn("shard", F.expr(f"pmod(xxhash64(doc_id, 1), {shards})"))

    used = sample.select(F.col("shard").alias("to")).distinct()
    parts, folder = used.count(), scratch_dir(spark, "states")
    # Added in a fixed order, so that the same texts always give the same weights.
    average = [F.expr(f"aggregate(sort_array(collect_list({x})), 0D, (total, x) -> total + x) / {parts}").alias(x) for x in ("z", "n")]
    state = spark.createDataFrame([(int(ALWAYS), 0.0, 0.0)], STATE)
    for number in range(ROUNDS):
        given = state.crossJoin(F.broadcast(used)).groupBy("to")
        learned = sample.groupBy("shard").cogroup(given).applyInArrow(_trainer(rates), STATE)
        learned.groupBy("feature").agg(*average).write.parquet(os.path.join(folder, str(number)))
        state = spark.read.parquet(os.path.join(folder, str(number)))
    keys, z, n = _arrays(state.where(F.abs("z") > rates.l1).toArrow())
    return Model(keys, rates.weights(z, n))


def _arrays(state: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, sorted, and their ``z`` and ``n``."""
    keys = state.column("feature").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], state.column("z").to_numpy()[order], state.column("n").to_numpy()[order]


def _trainer(rates: Rates):
    """A function that learns from one shard, starting from the average state of the last round."""

    def run(shard: pa.Table, state: pa.Table) -> pa.Table:
        keys, z, n = _arrays(state)
        shard = shard.sort_by("doc_id")
        texts = []
        for _, _, data, bounds in blocks(shard.column("text")):
            hashes, of_text = text_features(data, bounds)
            order = np.argsort(of_text, kind="stable")
            texts += [distinct(x) for x in np.split(hashes[order], np.searchsorted(of_text[order], np.arange(1, len(bounds) - 1)))]
        own = distinct(np.concatenate([keys, common_features(texts)]))
        own_z, own_n = np.zeros(len(own)), np.zeros(len(own))
        at = np.searchsorted(own, keys)
        own_z[at], own_n[at] = z, n
        for i, x in enumerate(texts):  # each text's hashes make room for its numbers
            at = np.minimum(np.searchsorted(own, x), len(own) - 1)
            texts[i] = at[own[at] == x]
        labels = shard.column("label").to_numpy()
        order = np.random.default_rng(len(texts)).permutation(len(texts))
        learn([texts[i] for i in order], labels[order], own_z, own_n, rates)
        return pa.table({"feature": own.view(np.int64), "z": own_z, "n": own_n})

    return run


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only the column ``text`` is read for the score; null and empty texts
    get the score of a text without words.  All columns of ``docs`` are
    kept; earlier columns named ``score`` or ``predicted`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text"))
            yield pa.record_batch([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept from learning, a quarter of all: a checksum of the id is 2 modulo 4."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
