"""Importance resampling: draws documents whose words resemble those of a target corpus.

Every run of one or two consecutive words is a feature, and a CRC deals
features to a fixed number of buckets.  A bucket gains what the target
corpus holds of it more than the documents do; the mean gain of a
document's features is its weight.  Adding random noise with a Gumbel
distribution and taking the highest sums draws documents without
replacement, in proportion to the exponential of their weights.

CRCs are computed for all features of a block of text at once: the bytes
of its different features are laid into one matrix per length, and a
matrix updates the CRCs of all its rows column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deliverlens.llm import text
from deliverlens.sources.sinks import scratch_dir

#: Steps of the score that make one unit of a logarithm.
STEPS = 1000


def crc_table() -> np.ndarray:
    """What each value of a byte does to a CRC-32, by the usual reversed polynomial."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return crc


_CRC = crc_table()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every stretch of ``data``, one matrix of bytes for each length.

    A matrix of few long rows gains nothing, so ``zlib`` sums those rows.
    """
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, firsts[1:])):
        if len(rows) < 8 * size:
            found[rows] = [zlib.crc32(data[a : a + size]) for a in starts[rows].tolist()]
            continue
        columns = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, size)[starts[rows]].T)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = _CRC[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        found[rows] = ~crc
    return found


def features(column: pa.Array, order: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Buckets of all features of a text column, for blocks of whole texts.

    Yields the first and end row, the word bounds of the texts, and for runs
    of 1, 2... ``order`` words the bucket of the run at each word and whether
    that run stays in one text.
    """
    for first, end, data, bounds in text.blocks(column):
        starts, ends, word_bounds = text.word_spans(data, bounds, text.LETTERS)
        runs = []
        if len(starts):
            at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
            joined, letters = np.full(at[-1], 32, np.uint8), np.ones(at[-1], bool)
            letters[at[1:] - 1] = False
            joined[letters] = _LOWER[data[text.LETTERS[data] != 0]]
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(joined)])
            word = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            different, run = word.max() + 1, word
            for width in range(1, min(order, len(starts)) + 1):
                if width > 1:
                    run = run[:-1] * different + word[width - 1 :]
                _, where, run = np.unique(run, return_index=True, return_inverse=True)
                crc = crcs(joined, at[where], at[where + width] - at[where] - 1)
                runs.append(((crc % buckets).astype(np.int64)[run], text.inside_texts(word_bounds, width)))
        yield first, end, word_bounds, runs


def bucket_counts(docs: DataFrame, order: int = 2, buckets: int = 10_000) -> np.ndarray:
    """How many features of all ``text`` in ``docs`` each bucket holds; a task sends on no more than its buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, runs in features(batch.column(0), order, buckets):
                for bucket, whole in runs:
                    held += np.bincount(bucket[whole], minlength=buckets)
        used = np.flatnonzero(held)
        yield pa.record_batch([pa.array(used), pa.array(held[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``floor(1000 * ln)`` of a bucket's share of the ``wanted`` features over that of those ``held``, each count plus one."""
    all_held, all_wanted = float(held.sum() + len(held)), float(wanted.sum() + len(wanted))
    return np.array([math.floor(STEPS * math.log((t + 1.0) * all_held / ((s + 1.0) * all_wanted))) for s, t in zip(held.tolist(), wanted.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, order: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """How much each text of ``docs`` resembles the texts of ``target``, and its score in a draw.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text_hash``,
    ``n_words``, ``n_features``, ``weight`` and ``score``, which is the weight
    plus noise from ``seed`` and ``doc_id``.  A null or wordless text has weight 0.
    Rows without ``doc_id`` share one value of noise.
    """
    gains = bucket_gains(bucket_counts(docs, order, buckets), bucket_counts(target, order, buckets))

    def weigh(column: pa.Array) -> pa.Array:
        words, counted, weights = (np.zeros(len(column), np.int64) for _ in range(3))
        for first, end, word_bounds, runs in features(column, order, buckets):
            words[first:end] = np.diff(word_bounds)
            for bucket, whole in runs:
                for values, to in ((whole, counted), (np.where(whole, gains[bucket], 0), weights)):
                    before = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                    to[first:end] += np.diff(before[np.minimum(word_bounds, len(values))])
        return pa.StructArray.from_arrays([pa.array(words), pa.array(counted), pa.array(weights // np.maximum(counted, 1))], names=["n_words", "n_features", "weight"])

    weighed = F.arrow_udf(weigh, "n_words bigint, n_features bigint, weight bigint")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-STEPS * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), weighed("text").alias("w"), noise.alias("noise"))
    return found.select("doc_id", "text_hash", "w.*", (F.col("w.weight") + F.col("noise")).alias("score"))


def draw(scores: DataFrame, percent: int = 25, min_words: int = 20) -> DataFrame:
    """``scores`` with the ``rank`` of the drawn rows, from 1, and null for all others.

    Of the rows with at least ``min_words`` words, ``percent`` per cent with
    the highest ``score`` are drawn, equal scores by smaller ``doc_id``.  Rows
    are counted by score first, so only rows of one score are put in order
    together.  The noise spreads any weight, however many rows share it: one
    score holds fewer than 1 in 2,700 rows.  ``scores`` is read twice.
    """
    fit = scores.where(F.col("n_words") >= min_words)
    held = fit.groupBy("score").agg(F.count("*").alias("n"))
    # Scores are whole numbers within some tens of thousands, so these windows order no more rows than that.
    held = held.select(
        "score", F.expr("sum(n) over (order by score desc) - n").alias("above"), F.expr("sum(n) over ()").alias("of"),
    ).where(F.col("above") < F.floor(F.col("of") * percent / 100))
    chance = scores.withColumn("fit", F.col("n_words") >= min_words)
    place = F.expr("row_number() over (partition by score, fit order by doc_id nulls last, text_hash)")
    ranked = chance.withColumn("place", place).join(held, "score", "left")
    rank = F.col("above") + F.col("place")
    drawn = F.col("fit") & (rank <= F.floor(F.col("of") * percent / 100))
    return ranked.select(*[scores[c] for c in scores.columns], F.when(drawn, rank).cast("bigint").alias("rank"))


def ranked_documents(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20) -> DataFrame:
    """``importance`` of all ``docs``, saved once, with the ``rank`` of those drawn."""
    saved = scratch_dir(docs.sparkSession, "importance")
    importance(docs, target).write.parquet(saved)
    return draw(docs.sparkSession.read.parquet(saved), percent, min_words)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns; rows with equal id and text stay or go together."""
    drawn = ranked_documents(docs, target, percent, min_words).where("rank is not null").select(F.col("doc_id").alias("_id"), "text_hash").distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_id"]) & (F.xxhash64(docs["text"]) == drawn["text_hash"]), "left_semi")
