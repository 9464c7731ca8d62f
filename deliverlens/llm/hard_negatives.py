"""Hard negatives: rows of another label that an anchor scores almost as high as its own.

Scores are inner products of vectors in whole steps, so they are exact up
to 2**53.  Each block of rows is cut into buckets of similar length.  A
bucket whose longest row can't reach the score that an anchor still needs
is passed over.  In the others, a score needs a small enough angle between
anchor and row, and two vectors' angles to a coordinate axis never differ
by more than the angle between them.  Every bucket therefore keeps its
rows' angles to each axis in order: for the axes nearest to the anchor, the
feasible ranges are cut out of these lists and intersected, and only the
rows left are multiplied out.

Every block of anchors meets every block of rows once, by an equi-join on
a grid of cells, and only the best few rows per anchor leave a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from deliverlens.sources.sinks import scratch_dir

#: Rows in a block; rows of a bucket are at least so long compared with its longest; axes whose ranges are intersected.
ROWS, SIMILAR, AXES = 8192, 0.9, 3

BLOCK = "ids binary, labels binary, limits binary, weights binary, terms int, cell bigint"

#: Anchors multiplied with a bucket at a time.
TOGETHER = 256


def one_per_id(vectors: DataFrame) -> DataFrame:
    """Valid rows of ``vectors``, one for each ``vec_id``: of several, the one with the highest label, then vector.

    Rows with a null id or label take no part, nor do vectors that are
    null or hold a null or non-finite component.
    """
    finite = "vec_id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    chosen = vectors.select("vec_id", "label", "embedding").where(finite)
    return chosen.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")


def packed(rows: DataFrame, steps: int) -> DataFrame:
    """Blocks of up to ``ROWS`` rows of ``vec_id``, ``label``, ``embedding`` and ``limits``, an array of doubles.

    Components become ``floor(steps * component)``.  Shorter lists lack their last places: zeros, or no limit.
    """

    def matrix(lists: pa.ListArray, fill: float) -> np.ndarray:
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(lists)), sizes)
        out = np.full((len(lists), int(sizes.max(initial=1))), fill)
        out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
        return out

    def block(table: pa.Table) -> pa.RecordBatch:
        ids, labels, limits, vectors = (c.combine_chunks() for c in table.columns)
        weights = np.floor(matrix(vectors, 0.0) * steps)
        small = np.abs(weights).max(initial=0) < 1 << 31
        fields = [ids.to_numpy(), labels.to_numpy(), matrix(limits, -np.inf), weights.astype(np.int32) if small else weights]
        return pa.record_batch([pa.array([f.tobytes()], pa.binary()) for f in fields] + [pa.array([weights.shape[1]], pa.int32()), ids[:1]], names=["ids", "labels", "limits", "weights", "terms", "cell"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= ROWS:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, ROWS))
                waiting = table.slice(ROWS).to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    columns = [F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("limits").cast("array<double>"), F.col("embedding").cast("array<double>")]
    return rows.select(*columns).mapInArrow(run, BLOCK)


def unpacked(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels, limits and weights of a packed block."""
    ids, labels = (np.frombuffer(row[prefix + name], np.int64) for name in ("ids", "labels"))
    data, terms = row[prefix + "weights"], row[prefix + "terms"]
    weights = np.frombuffer(data, np.int32 if len(data) == 4 * len(ids) * terms else np.float64)
    return ids, labels, np.frombuffer(row[prefix + "limits"], np.float64).reshape(len(ids), -1), weights.reshape(len(ids), terms).astype(np.float64)


class Bucket:
    """Rows of similar length with, for each axis, their angles to it in order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.weights, self.longest = ids, labels, weights, lengths[0]
        self.angles = np.arccos(np.clip(weights / np.maximum(lengths, 1e-100)[:, None], -1, 1))
        self.order = np.argsort(self.angles, axis=0)
        self.lists = np.take_along_axis(self.angles, self.order, axis=0)

    def feasible(self, angles: np.ndarray, axes: np.ndarray, widest: float) -> np.ndarray:
        """Rows whose angle to each of ``axes`` is within ``widest`` of the anchor's."""
        widest += 1e-6
        ranges = [np.searchsorted(self.lists[:, a], (angles[a] - widest, angles[a] + widest)) for a in axes]
        narrowest = min(range(len(axes)), key=lambda i: ranges[i][1] - ranges[i][0])
        rows = self.order[slice(*ranges[narrowest]), axes[narrowest]]
        others = np.delete(axes, narrowest)
        return rows[(np.abs(self.angles[np.ix_(rows, others)] - angles[others]) <= widest).all(axis=1)]


def buckets(ids: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Iterator[Bucket]:
    """The rows in buckets, longest first."""
    lengths = np.linalg.norm(weights, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, labels, weights, lengths = ids[order], labels[order], weights[order], lengths[order]
    first = 0
    while first < len(ids):
        end = first + int(np.searchsorted(-lengths[first:], -SIMILAR * lengths[first], side="right"))
        yield Bucket(ids[first:end], labels[first:end], weights[first:end], lengths[first:end])
        first = end


def leaders(scores: np.ndarray, ids: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in order, and for each limit the places of the ``k`` best that don't exceed it, with a mask of those that exist."""
    order = np.lexsort((ids, -scores))
    places = np.searchsorted(-scores[order], -limits)[:, None] + np.arange(k)
    return order, places, places < len(order)


def scored(bucket: Bucket, anchors: np.ndarray, weights: np.ndarray, angles: np.ndarray, axes: np.ndarray, reach: np.ndarray) -> Iterator[tuple]:
    """Each of the ``anchors`` with the rows of a bucket that it may need, and their scores."""
    wide = []
    for i in anchors:
        if reach[i] > 0:
            left = bucket.feasible(angles[i], axes[i], np.arccos(min(reach[i], 1.0)))
            if 4 * len(left) <= len(bucket.ids):
                yield i, left, bucket.weights[left] @ weights[i]
                continue
        wide.append(i)
    # Ranges that leave much of a bucket aren't worth cutting out; such anchors are multiplied with all of it.
    for first in range(0, len(wide), TOGETHER):
        some = wide[first : first + TOGETHER]
        for i, scores in zip(some, weights[some] @ bucket.weights.T):
            yield i, slice(None), scores


def search(anchors: tuple, rows: tuple, k: int, same_label: bool, percent: int) -> Iterator[tuple]:
    """For each anchor and each of its limits, the ``k`` best rows of a block between ``percent`` per cent of it and the limit.

    A limit of infinity takes rows of any score; one of minus infinity stands for none.
    """
    ids, labels, limits, weights = anchors
    width = max(weights.shape[1], rows[3].shape[1])
    weights, others = (np.pad(w, ((0, 0), (0, width - w.shape[1]))) for w in (weights, rows[3]))
    lengths = np.maximum(np.linalg.norm(weights, axis=1), 1e-100)
    angles = np.arccos(np.clip(weights / lengths[:, None], -1, 1))
    axes = np.argsort(-np.abs(weights), axis=1)[:, :AXES]
    lows = np.where(np.isinf(limits), -limits, limits * percent / 100 - 1)
    needed = lows.min(axis=1)
    kept = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
    for bucket in buckets(*rows[:2], others):
        reach = needed / (lengths * max(bucket.longest, 1e-100))
        for i, left, scores in scored(bucket, np.flatnonzero(reach <= 1 + 1e-9), weights, angles, axes, reach):
            at, label = bucket.ids[left], bucket.labels[left]
            good = (scores >= needed[i]) & (scores <= limits[i].max()) & ((label == labels[i]) == same_label) & (at != ids[i])
            if not good.any():
                continue
            scores, at = np.concatenate([kept[i][0], scores[good]]), np.concatenate([kept[i][1], at[good]])
            order, places, exist = leaders(scores, at, limits[i], k)
            used = order[np.unique(places[exist])]
            # Once a limit has k rows, only those at least as good as its last are of use.
            last = np.where(exist[:, -1], scores[order[np.minimum(places[:, -1], len(order) - 1)]], -np.inf)
            needed[i] = np.maximum(lows[i], last).min()
            kept[i] = scores[used], at[used]
    for i, (scores, at) in enumerate(kept):
        order, places, exist = leaders(scores, at, limits[i], k)
        limit, place = np.nonzero(exist)
        chosen, limit = order[places[limit, place]], limits[i][limit]
        good = np.isinf(limit) | (percent * limit <= 100 * scores[chosen])
        yield np.full(good.sum(), ids[i]), limit[good], at[chosen[good]], scores[chosen[good]]


def best_within(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool, percent: int, steps: int) -> DataFrame:
    """``anchor_id``, ``limit``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each limit of each anchor."""
    down, across = max(1, -(-anchors.count() // ROWS)), max(1, blocks.count())
    asked = packed(anchors.repartition(down), steps)
    asked = asked.select(*[F.col(c).alias(f"a_{c}") for c in asked.columns], F.expr(f"pmod(xxhash64(cell), {down})").alias("down"), F.expr(f"explode(sequence(0L, {across - 1}L))").alias("across"))
    blocks = blocks.select("*", F.expr(f"pmod(xxhash64(cell), {across})").alias("across"), F.expr(f"explode(sequence(0L, {down - 1}L))").alias("down"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (pair,) = batch.slice(i, 1).to_pylist()
                anchor, limit, at, score = (np.concatenate(c) for c in zip(*search(unpacked(pair, "a_"), unpacked(pair), k, same_label, percent)))
                yield pa.record_batch([pa.array(anchor), pa.array(limit), pa.array(at), pa.array(score.astype(np.int64))], names=["anchor_id", "limit", "vec_id", "score"])

    found = blocks.join(asked, ["across", "down"]).drop("across", "down").mapInArrow(run, "anchor_id bigint, limit double, vec_id bigint, score bigint")
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by anchor_id, limit order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, steps: int = 256) -> DataFrame:
    """The hardest negatives of each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``;
    ``is_anchor`` is a condition on ``vec_id``.  An anchor's positives are the
    ``positives`` rows of its own label with the highest scores; for each of
    them, the ``negatives`` best rows of other labels count that score no
    more than it and at least ``percent`` per cent of it.  Equal scores go by
    smaller ``vec_id``.  Columns: ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score``, ``negative_score``.  See ``one_per_id``
    for invalid and repeated rows; a positive without negatives has no rows.
    """
    spark, folder = vectors.sparkSession, scratch_dir(vectors.sparkSession, "hard-negatives")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = one_per_id(vectors)
    blocks = saved(packed(rows.withColumn("limits", F.array().cast("array<double>")), steps), "blocks")
    anchors = saved(rows.where(is_anchor), "anchors")
    any_score = F.array(F.lit(float("inf")))
    own = saved(best_within(anchors.withColumn("limits", any_score), blocks, positives, True, percent, steps).drop("limit", "rank"), "positives")
    limits = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.col("score").cast("double")).alias("limits"))
    found = best_within(anchors.join(limits, "vec_id"), blocks, negatives, False, percent, steps)
    own = own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("score").cast("double").alias("limit"))
    return own.join(found, ["anchor_id", "limit"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
