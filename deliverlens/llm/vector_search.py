"""Exact top-k inner products of query vectors against a whole table.

A vector is a sparse row: its components, in whole steps of 1/256, are the
weights of terms 0, 1, 2...  Scores are accumulated term at a time: each
term's postings, the candidates that have it and their weights, are
scattered into a dense array of scores for every query that has the term.
A partition selection then keeps the k best of each block, and the blocks'
winners are merged.  All arithmetic is in integers, so scores are exact.

Queries and candidates travel as packed blocks of bounded size.  Every
query block meets every candidate block once, on a grid of cells dealt out
by an ordinary equi-join, and only k rows per query leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Vectors in a block of candidates and of queries.
CANDIDATES, QUERIES = 4096, 512

BLOCK = "ids binary, weights binary, terms int, part int"


def pack_vectors(vectors: DataFrame, rows: int, steps: int = 256) -> DataFrame:
    """Blocks of up to ``rows`` vectors from ``vec_id`` and ``embedding``.

    Weights are ``floor(steps * component)``.  Vectors that are null or
    hold a null or non-finite component are left out; an empty vector
    counts as all zeros.  Shorter vectors lack the last terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                ids, lists = (c.slice(first, rows) for c in batch.columns)
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                of = np.repeat(np.arange(len(ids)), sizes)
                term = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                weights = np.zeros((len(ids), int(sizes.max(initial=0))), np.int64)
                weights[of, term] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps)
                yield pa.record_batch(
                    [
                        pa.array([ids.to_numpy().astype(np.int64).tobytes()], pa.binary()),
                        pa.array([weights.tobytes()], pa.binary()),
                        pa.array([weights.shape[1]], pa.int32()),
                        pa.array([first // rows], pa.int32()),
                    ],
                    names=["ids", "weights", "terms", "part"],
                )

    finite = "embedding is not null and vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    chosen = vectors.where(finite).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return chosen.mapInArrow(run, BLOCK)


def block_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all query rows with all candidate rows, term at a time."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        posted, asked = np.flatnonzero(candidates[:, term]), np.flatnonzero(queries[:, term])
        products = np.multiply.outer(queries[asked, term], candidates[posted, term])
        if products.size == scores.size:
            scores += products
        else:
            scores[np.ix_(asked, posted)] += products
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of a row, equal scores by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        level = level[np.argsort(ids[level], kind="stable")][: k - len(above)]
        return np.concatenate([above, level])
    return np.arange(len(scores))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, steps: int = 256) -> DataFrame:
    """The ``k`` candidates with the highest score for each query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds
    are queries, and every other valid row is a candidate for each of them.
    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.  Equal
    scores rank by smaller ``vec_id``; with fewer than ``k`` candidates, all
    are returned, and a query alone in the table has no rows.  Rows with one
    ``vec_id`` count once: the one with the greatest vector, in the order of
    its components.
    """
    vectors = vectors.groupBy("vec_id").agg(F.max(F.struct("embedding", is_query.alias("asked"))).alias("row")).select("vec_id", "row.*")
    is_query = F.col("asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                asked, ids = np.frombuffer(pair["q_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
                queries = np.frombuffer(pair["q_weights"], np.int64).reshape(len(asked), -1)
                candidates = np.frombuffer(pair["weights"], np.int64).reshape(len(ids), -1)
                found = []
                for first in range(0, len(asked), 32):
                    for query, row in zip(asked[first:], block_scores(queries[first : first + 32], candidates)):
                        others = np.flatnonzero(ids != query)
                        at = others[best(row[others], ids[others], k)]
                        found.append((np.full(len(at), query), ids[at], row[at]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    queries = pack_vectors(vectors.where(is_query), QUERIES, steps)
    candidates = pack_vectors(vectors, CANDIDATES, steps)
    rows = vectors.agg(F.count("*").alias("all"), F.count_if(is_query).alias("asked")).first()
    down, across = -(-rows["asked"] // QUERIES) or 1, -(-rows["all"] // CANDIDATES) or 1
    queries = queries.select(
        F.col("ids").alias("q_ids"), F.col("weights").alias("q_weights"), F.expr(f"pmod(xxhash64(ids), {down})").cast("int").alias("down"),
        F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across"),
    )
    candidates = candidates.select(
        "ids", "weights", F.expr(f"pmod(xxhash64(ids), {across})").cast("int").alias("across"),
        F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"),
    )
    pairs = candidates.join(queries, ["across", "down"]).select("q_ids", "q_weights", "ids", "weights")
    found = pairs.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
