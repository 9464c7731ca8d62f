"""Packing documents into training sequences of a fixed number of tokens.

Documents become items no longer than a sequence: only longer ones are
cut, so that all pieces but the first are full.  The items are then packed
into as few sequences as possible, globally.

How full the sequences get depends only on how many items there are of
each length, and there are at most ``capacity`` lengths.  So the items are
counted by length in Spark, the counts are packed on the driver in
``plan`` at a cost that doesn't depend on the number of documents, and
each item finds its own place from its number among the items of its
length.  No text and no list of documents leaves the executors.

``plan`` first applies the dominance reduction of Martello and Toth: a
sequence is fixed for good where the longest item left, alone or with the
largest item that still fits beside it, is provably at least as good as
any other way to fill that sequence.  What remains goes, longest first,
into the fullest sequence that still has room (best fit).
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deliverlens.llm.bpe import vocabulary
from deliverlens.sources.sinks import scratch_dir

#: Items number ``first`` to ``first + bins * each - 1`` of a length go into ``bins`` sequences
#: from number ``sequence`` on, ``each`` to a sequence, the first at ``offset``.
PLACES = "length int, first bigint, bins bigint, each int, sequence bigint, offset int"


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of ``PLACES`` that pack ``counts`` items of each length."""
    left = Counter({length: n for length, n in counts.items() if n > 0})
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    taken: Counter = Counter()
    rows, sequences = [], 0

    def place(length: int, bins: int, each: int, sequence: int, offset: int) -> None:
        rows.append((length, taken[length], bins, each, sequence, offset))
        taken[length] += bins * each
        left[length] -= bins * each
        if not left[length]:
            del left[length]

    remainder: Counter = Counter()
    while left:
        longest = max(left)
        partner, bins = _dominant(left, longest, capacity)
        if not bins:
            remainder[longest] = left.pop(longest)
            continue
        if partner == longest:
            place(longest, bins, 2, sequences, 0)
        else:
            place(longest, bins, 1, sequences, 0)
            if partner:
                place(partner, bins, 1, sequences, longest)
        sequences += bins

    left = remainder
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences, as first and number
    while left:
        length = max(left)
        free = min((r for r in room if r >= length), default=0)
        if free:
            first, bins = room[free].pop()
            if not room[free]:
                del room[free]
        else:
            free, first, bins = capacity, sequences, -(-left[length] // (capacity // length))
            sequences += bins
        each = min(free // length, left[length])
        used = min(bins, left[length] // each)
        place(length, used, each, first, capacity - free)
        if free - each * length:
            room.setdefault(free - each * length, []).append((first, used))
        if used < bins:
            room.setdefault(free, []).append((first + used, bins - used))
    return rows


def _dominant(left: Counter, longest: int, capacity: int) -> tuple[int, int]:
    """The partner that dominates every other filling beside ``longest``, and for how many sequences.

    A partner dominates if it fills the sequence exactly, or if no two or
    more items that fit together are longer than it.  (0, n): nothing fits
    beside the longest items.  (0, 0): no partner is known to dominate.
    """
    free = capacity - longest
    fitting = sorted((x for x in left if x <= free), reverse=True)
    if not fitting:
        return 0, left[longest]
    partner = fitting[0]
    if partner != free:
        sums, every = 0, (1 << free + 1) - 1  # bit i: i is the length of one or more items together
        for x in fitting:
            sums |= 1 << x
        singles, together = sums, 0
        while True:
            more = together
            for x in fitting:
                more |= ((singles | together) << x) & every
            if more >> partner + 1:
                return 0, 0
            if more == together:
                break
            together = more
    if partner == longest:
        return partner, left[longest] // 2
    return partner, min(left[longest], left[partner])


def token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document's ids are those of the vocabulary at ``path`` and then
    ``end_id``, so that a null or empty text has one id.  A document
    longer than ``capacity`` is cut so that every piece but the first is full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, ids in enumerate(vocab.encode_texts(batch.column(1))):
                ids = np.append(ids, np.array([end_id], "<u4"))
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            of, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch(
                [batch.column(0).take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` has a ``length`` from 1 to ``capacity``; other columns are
    kept.  Every sequence is filled from 0 without gaps.  The pieces are
    saved once in the checkpoint folder, because they are numbered in one
    pass and placed in the next.
    """
    spark = pieces.sparkSession
    saved = scratch_dir(spark, "pieces")
    pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).write.parquet(saved)
    pieces = spark.read.parquet(saved)

    tally = pieces.groupBy("length", "_part").count()
    counts = {r["length"]: r["n"] for r in tally.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(plan(counts, capacity), PLACES)

    # Number the pieces of each length: those of earlier parts first, then by row.
    before = tally.selectExpr(
        "length", "_part", "sum(count) over (partition by length order by _part rows between unbounded preceding and 1 preceding) as _before"
    )
    numbered = pieces.withColumn("_in_part", F.expr("row_number() over (partition by length, _part order by _row) - 1"))
    numbered = numbered.join(before, ["length", "_part"]).withColumn("_number", F.col("_in_part") + F.coalesce("_before", F.lit(0)))

    by_length = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "bins", "each", "sequence", "offset"))).alias("_places"))
    placed = numbered.join(F.broadcast(by_length), "length").withColumn(
        "_place", F.expr("element_at(filter(_places, p -> p.first <= _number), -1)")
    )
    step = "(_number - _place.first)"
    return placed.withColumns(
        {
            "sequence_id": F.expr(f"_place.sequence + {step} div _place.each"),
            "offset": F.expr(f"_place.offset + ({step} % _place.each) * length"),
        }
    ).drop("_part", "_row", "_in_part", "_before", "_number", "_places", "_place")


def pack_documents(docs: DataFrame, path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Whole ``docs`` (``doc_id``, ``text``; null text: empty) packed into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``.  Documents with equal texts
    are packed each on its own; no documents give no rows.
    """
    packed = pack(token_pieces(docs, path, capacity, end_id), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
