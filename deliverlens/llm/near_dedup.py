"""Groups of near-duplicate documents by HyperMinHash.

A document is its set of word shingles.  Its signature has a register for
each of ``REGISTERS`` hash functions: the number of leading zeros of the
smallest hash and the ten bits after them, so a register takes two bytes
whatever the size of the set.  Documents that agree on a band of registers
are candidates.  The share of equal registers, corrected for those that
agree by chance, estimates their similarity and drops most false
candidates, however many share the band; what is left is confirmed on the
full sets.

Equal sets are merged first, so a group of exact copies counts once.  The
remaining candidates form families.  Within a family all sets are compared
exactly, as products of incidence matrices in blocks of bounded size, so
no link is lost, and only a spanning forest of links leaves a task: pairs
within a group are never written out, however large it is.

Documents are told apart by a number that each row gets once and keeps, so
repeated rows and rows with a null ``doc_id`` count like all others.

With 32 bands of 5 registers, two documents at a similarity of 0.8 share
no band with a probability of about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deliverlens.operators.components import components
from deliverlens.llm.text import FOLDED, blocks, distinct, mix, shingle_hashes, word_hashes, word_spans
from deliverlens.sources.sinks import scratch_dir

BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10

#: Chance that the registers of unrelated sets agree.
CHANCE = 0.35 / 2**MANTISSA_BITS

#: Sets that share a band are compared by signature up to this number; larger buckets become part of one family.
COMPARED = 16_384

#: Sets, on average, of the buckets that are compared in one go.
CELL_SETS = 20_000

#: Sets, and shingles of these, in a block of a family.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000

#: Shingles, on average, of the small families that are compared in one go.
CELL_SHINGLES = 100_000

_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of every text; a text with fewer words is one shingle."""
    for _, _, data, bounds in blocks(column):
        starts, _, word_bounds = word_spans(data, bounds, FOLDED)
        words = word_hashes(data, starts, FOLDED)
        hashes = shingle_hashes(words, width)
        for first, end in zip(word_bounds[:-1], word_bounds[1:]):
            if end - first >= width:
                yield distinct(hashes[first : end - width + 1])
            else:
                yield shingle_hashes(words[first:end], end - first) if end > first else words[:0]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of sets that aren't empty, one row each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat(values * factor, starts) for factor in _FACTORS], axis=1)
    zeros = 32 - np.frexp(least.astype(np.float64))[1].astype(np.uint32)
    following = (least.astype(np.uint64) << (zeros + 1).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    return (zeros << MANTISSA_BITS | (following >> np.uint64(32 - MANTISSA_BITS)).astype(np.uint32)).astype(np.uint16)


def similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of signatures, row by row."""
    return np.maximum(((left == right).mean(axis=1) - CHANCE) / (1 - CHANCE), 0)


SIGNATURE = "n_shingles bigint, sum_a bigint, sum_b bigint, signature binary"


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``row_id``, ``doc_id``, size of the shingle set, two checksums of it, and the signature (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                sets = list(shingle_sets(rows.column(2), width))
                full = [s for s in sets if len(s)]
                found = iter(registers(full) if full else ())
                yield pa.record_batch(
                    [
                        rows.column(0),
                        rows.column(1),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["row_id", "doc_id", "n_shingles", "sum_a", "sum_b", "signature"],
                )

    return docs.select("row_id", F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "row_id bigint, doc_id bigint, " + SIGNATURE)


def candidates(sets: DataFrame, least: float) -> DataFrame:
    """Edges ``a``-``b`` that join all sets (``id``, ``signature``) which may be similar into families."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                ids, found = (c.slice(first, 2000) for c in batch.columns)
                found = np.frombuffer(b"".join(found.to_pylist()), np.uint16).reshape(len(ids), BANDS, BAND_REGISTERS)
                keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(ids), BANDS))
                for i in range(BAND_REGISTERS):
                    keys = mix(keys * np.uint64(1 << 16) + found[:, :, i])
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids.to_numpy(), BANDS))], names=["band", "id"])

    # Four standard deviations below the threshold.
    margin = least - 4 * np.sqrt(least * (1 - least) / REGISTERS)
    rows = sets.select("id", "signature").mapInArrow(bands, "band bigint, id bigint")
    sizes = rows.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("low")).where("size > 1")
    shared = sets.sparkSession.read.parquet(_saved(rows.join(sizes, "band"), "bands"))

    large = shared.where(F.col("size") > COMPARED).select(F.col("low").alias("a"), F.col("id").alias("b")).where("a != b")
    small = shared.where(F.col("size") <= COMPARED).join(sets.select("id", "signature"), "id")
    cell = F.expr(f"pmod(xxhash64(band), {shared.count() // CELL_SETS + 1})").alias("cell")
    likely = small.select("band", "id", "signature", cell).groupBy("cell").applyInArrow(lambda table: likely_links(table, margin), "a bigint, b bigint")
    return large.union(likely).distinct()


def likely_links(table: pa.Table, margin: float) -> pa.Table:
    """Links that connect the sets of each ``band`` whose signatures are at least ``margin`` alike, directly or through others."""
    table = table.sort_by([("band", "ascending"), ("id", "ascending")])
    bands, ids = table.column("band").to_numpy(), table.column("id").to_numpy()
    signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, REGISTERS)
    cuts = np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1], [True]]))
    to = np.repeat(cuts[:-1], np.diff(cuts))
    alike = np.concatenate([similarity(signed[i : i + 4096], signed[to[i : i + 4096]]) >= margin for i in range(0, len(ids), 4096)])
    # Most sets are like the first of their band; the others are looked for from set to set.
    missed = np.add.reduceat(~alike, cuts[:-1], dtype=np.int64)
    for first, end in zip(cuts[:-1][missed > 0], cuts[1:][missed > 0]):
        left, waiting = np.arange(first, end)[~alike[first:end]], list(np.arange(first, end)[alike[first:end]][1:])
        while len(left):
            if not waiting:
                waiting, left = [left[0]], left[1:]
                to[waiting[0]] = waiting[0]
            at = waiting.pop()
            near = similarity(signed[left], signed[at]) >= margin
            to[left[near]] = at
            waiting.extend(left[near])
            left = left[~near]
    moved = np.flatnonzero(to != np.arange(len(to)))
    return pa.table({"a": ids[to[moved]], "b": ids[moved]})


def links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """A spanning forest of the exact links among the texts of one cell, family by family."""
    table = table.sort_by([("family", "ascending"), ("id", "ascending")])
    ids, families = table.column("id").to_numpy(), table.column("family").to_numpy()
    sets = list(shingle_sets(table.column("text"), width))
    cuts = np.flatnonzero(np.concatenate([[True], families[1:] != families[:-1], [True]]))
    left, right = [], []
    for first, end in zip(cuts[:-1], cuts[1:]):
        group = forest(sets[first:end], percent)
        moved = np.flatnonzero(group != np.arange(end - first))
        left.append(ids[first:end][group[moved]])
        right.append(ids[first:end][moved])
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first one that links connect it to.

    Two sets are linked if ``100 * intersection >= percent * union``.
    """
    sizes = np.array([len(s) for s in sets])
    every, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    every, of = every[order], of[order]
    new = np.concatenate([[True], every[1:] != every[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    of, column = of[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (8 << 20) // len(sets))
    for first in range(0, int(shared.sum()), step):
        low, high = np.searchsorted(column, (first, first + step))
        present = np.zeros((len(sets), min(step, int(shared.sum()) - first)), np.float32)
        present[of[low:high], column[low:high] - first] = 1
        common += present @ present.T
    linked = common * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :]).astype(np.float64)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        low = np.where(linked, group[None, :], len(sets)).min(axis=1)
        low = low[low]
        if (low == group).all():
            return group
        group = low


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under links between similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``.  Words are split at white space,
    with A-Z lower-cased.  Two documents are linked if the intersection of
    their sets of ``width``-word shingles is at least ``percent`` per cent
    of the union.  Columns: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links lead to) and ``kept`` (whether this is the
    one row of its component to keep: the one with that id, or the first of
    several).  A null id comes after all others.  A text without words has
    no shingles and no links.
    """
    return _row_groups(_numbered(docs.select("doc_id", "text")).select("row_id", "row.*"), width, percent).drop("row_id")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all columns."""
    numbered = _numbered(docs)
    kept = _row_groups(numbered.select("row_id", "row.doc_id", "row.text"), width, percent).where("kept").select("row_id")
    return numbered.join(kept, "row_id", "left_semi").select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """Each ``row`` of ``docs`` and a unique ``row_id``, saved, so that every later read finds the same numbers."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row"))
    return docs.sparkSession.read.parquet(_saved(numbered, "numbered"))


def _row_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``near_duplicates`` of numbered ``docs``, with ``row_id``."""
    spark = docs.sparkSession
    signed = spark.read.parquet(_saved(signatures(docs, width), "signatures"))
    same = ["n_shingles", "sum_a", "sum_b"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("row_id").alias("id"), F.min_by("signature", "row_id").alias("signature"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first"),
    )
    sets = spark.read.parquet(_saved(sets, "sets"))

    cell_count = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // CELL_SHINGLES + 1
    families = components(candidates(sets, percent / 100)).withColumnRenamed("component", "family")
    families = families.join(sets.select("id", "n_shingles"), "id")
    sizes = families.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    # A text of a family with several blocks goes to a cell for each other block.
    cells = families.join(sizes, "family").withColumn("block", F.expr("pmod(xxhash64(id), blocks)").cast("int"))
    others = F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != block))")
    cells = cells.withColumn("other", F.explode(others)).select(
        "id", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.expr(f"if(blocks = 1, pmod(xxhash64(family), {cell_count}), -1 - family)").alias("cell"),
    )
    texts = docs.select(F.col("row_id").alias("id"), "text").join(families.select("id"), "id", "left_semi")
    texts = spark.read.parquet(_saved(texts, "texts"))
    confirmed = (
        cells.join(texts, "id").groupBy("cell", "low", "high")
        .applyInArrow(lambda table: links(table, width, percent), "a bigint, b bigint")
    )
    groups = components(confirmed)

    reached = sets.select(*same, "id", "first").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    firsts = reached.groupBy("component").agg(F.min("first").alias("first"))
    reached = reached.select(*same, "component").join(firsts, "component").select(*same, "first")
    found = signed.select("row_id", "doc_id", *same).join(reached, same, "left")
    return found.select(
        "row_id", "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("first.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
    )


def _saved(df: DataFrame, name: str) -> str:
    """The folder below the checkpoint folder that ``df`` was written to."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path
