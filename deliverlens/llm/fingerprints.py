"""Merkle-tree fingerprints of whole documents.

The leaves of a document's tree are its paragraphs (lines), with long ones
cut after words that a hash picks, so that an edit moves no cut elsewhere.
Words of more than ``LONG_WORD`` bytes, as in scripts without spaces, are
cut inside by their content too.  Consecutive leaves form sections, closed
in the same way.  A section is hashed from its leaves, and the root from
the sections.  A fingerprint is a string:

    root.section:leaves.section:leaves...

with 32 hex digits for the root, and 36 bits in 6 letters for each section
and leaf.  Equal texts have equal fingerprints.  ``likeness`` and
``changed_leaves`` compare two of them from the root down and look into
those sections only that differ.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from deliverlens.llm.text import blocks, distinct, mix, stretch_hashes, word_hashes, word_spans
from deliverlens.sources.sinks import scratch_dir

#: One word in so many ends a leaf, and one leaf in so many ends a section.
LEAF_WORDS, SECTION_LEAVES = np.uint64(7), np.uint64(16)

#: Letters that stand for the hash of a leaf or section.
DIGITS = 6

#: Bytes from which on a word is cut inside, and those between two such cuts at least and at most.
LONG_WORD, LEAST_CUT, MOST_CUT = 96, 24, 60

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)
_SHIFTS = np.arange(58, 58 - 6 * DIGITS, -6).astype(np.uint64)


def letters(hashes: np.ndarray) -> str:
    """The first 36 bits of every hash, as ``DIGITS`` letters each."""
    return _LETTERS[(hashes[:, None] >> _SHIFTS) & np.uint64(63)].tobytes().decode()


def cuts_inside(word: np.ndarray) -> np.ndarray:
    """Where a long word, given as bytes, is cut.

    A cut stands where the hash of four bytes is lower than all others up
    to ``LEAST_CUT`` bytes away, so that an edit elsewhere leaves it in
    place.  What is still longer than ``MOST_CUT`` bytes is cut about that
    far on: in a pattern repeated many times, where its lowest hash recurs.
    """
    grams = word[:-3].astype(np.uint64)
    for i in range(1, 4):
        grams = grams << np.uint64(8) | word[i : len(word) - 3 + i]
    hashes = mix(grams)
    least = np.lib.stride_tricks.sliding_window_view(hashes, LEAST_CUT).min(axis=1)
    at = np.arange(LEAST_CUT, len(least))
    at = at[(hashes[at] == least[at]) & (hashes[at] <= least[at - LEAST_CUT])]
    edges = np.concatenate([[0], at[hashes[at] < least[at - LEAST_CUT]], [len(word)]])
    further = (np.diff(edges) - 1) // MOST_CUT
    steps = np.arange(further.sum()) - np.repeat(np.cumsum(further) - further, further) + 1
    far = np.repeat(edges[:-1], further) + steps * MOST_CUT
    tied = np.append(at, len(word))[np.searchsorted(at, far)]
    return np.concatenate([edges[1:-1], np.where(tied < far + LEAST_CUT, tied, far)])


def fingerprints(column: pa.Array) -> list[str]:
    """The fingerprint of every text of a column; null counts as empty."""
    out: list[str] = []
    for _, _, data, bounds in blocks(column):
        if not len(data):
            out += [hashlib.blake2b(b"", digest_size=16).hexdigest()] * (len(bounds) - 1)
            continue
        starts, ends, _ = word_spans(data, bounds)
        picked = ends[word_hashes(data, starts) % LEAF_WORDS == 0]
        inside = [starts[i] + cuts_inside(data[starts[i] : ends[i]]) for i in np.flatnonzero(ends - starts >= LONG_WORD)]
        cuts = distinct(np.concatenate([picked, np.flatnonzero(data == 10) + 1, bounds, *inside]))
        leaves = stretch_hashes(data, cuts[:-1])
        of_text = np.searchsorted(cuts, bounds)
        closes = np.flatnonzero(mix(leaves) % SECTION_LEAVES == 0) + 1
        borders = distinct(np.concatenate([closes, of_text]))
        place = np.arange(len(leaves)) - np.repeat(borders[:-1], np.diff(borders))
        sections = mix(np.add.reduceat(leaves * (2 * place + 1).astype(np.uint64), borders[:-1]))
        of_leaves, of_sections = letters(leaves), letters(sections)
        in_text = np.searchsorted(borders, of_text)
        for i in range(len(bounds) - 1):
            parts = [hashlib.blake2b(sections[in_text[i] : in_text[i + 1]].tobytes(), digest_size=16).hexdigest()]
            for s in range(in_text[i], in_text[i + 1]):
                parts.append(f"{of_sections[DIGITS * s : DIGITS * (s + 1)]}:{of_leaves[DIGITS * borders[s] : DIGITS * borders[s + 1]]}")
            out.append(".".join(parts))
    return out


def _leaves(sections: list[str]) -> list[str]:
    return [s[i : i + DIGITS] for s in sections for i in range(DIGITS + 1, len(s), DIGITS)]


def likeness(left: str, right: str) -> float:
    """Share of leaves that two fingerprints have in common, from 0 to 1."""
    a, b = left.split("."), right.split(".")
    if a[0] == b[0]:
        return 1.0
    size = sum(len(s) // DIGITS - 1 for s in a[1:] + b[1:])
    shared = Counter(a[1:]) & Counter(b[1:])
    same = sum((len(s) // DIGITS - 1) * n for s, n in shared.items())
    rest_a, rest_b = Counter(a[1:]) - shared, Counter(b[1:]) - shared
    same += (Counter(_leaves(list(rest_a.elements()))) & Counter(_leaves(list(rest_b.elements())))).total()
    return 2 * same / size if size else 0.0


def changed_leaves(left: str, right: str) -> list[int]:
    """Numbers of the leaves of ``left``, from 0, that ``right`` lacks."""
    a, b = left.split("."), right.split(".")
    if a[0] == b[0]:
        return []
    kept, known, out, at = set(b[1:]), set(_leaves(b[1:])), [], 0
    for section in a[1:]:
        leaves = _leaves([section])
        if section not in kept:
            out += [at + i for i, leaf in enumerate(leaves) if leaf not in known]
        at += len(leaves)
    return out


def fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``fingerprint`` of its ``text``; no shuffle."""
    of_text = F.arrow_udf(lambda text: pa.array(fingerprints(text), pa.string()), "string")
    return docs.withColumn("fingerprint", of_text("text"))


COMPARED = (
    "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    own, changed, after = (fingerprints(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return pa.record_batch(
        [
            ids,
            pa.array(list(map(len, texts)), pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
            pa.array(own, pa.string()),
            pa.array(changed, pa.string()),
            pa.array(list(map(likeness, own, changed)), pa.float64()),
            pa.array(list(map(likeness, own, after)), pa.float64()),
        ],
        names=["doc_id", *(c.split()[0] for c in COMPARED.split(", "))],
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` against an edited version and against the next document.

    The edited text is the document with its last half replaced by the
    beginning of the next one, by ``doc_id`` (after the last: the first).
    This measures how well fingerprints tell edits from other texts.
    Columns: ``doc_id`` and those of ``COMPARED``.  Null texts count as
    empty; repeated ids follow one another by text; no documents, no rows.

    The documents are sorted into ranges once.  Inside a range each text
    meets the next in the sort order; the last text of each range, a few
    rows in all, meets the first of the next range in a second small step.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def edge(ids: pa.Array, text: str, name: str) -> pa.RecordBatch:
            blank = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
            return pa.record_batch([ids, *blank, pa.array([text], pa.string()), pa.array([name]), pa.array([part], pa.int32())], names=names)

        names = ["doc_id", *(c.split()[0] for c in COMPARED.split(", ")), "edge_text", "edge", "part"]
        held: tuple[pa.Array, str] | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, texts = batch.column(0).slice(at, 1000), [t or "" for t in batch.column(1).slice(at, 1000).to_pylist()]
                if held is None:
                    yield edge(ids.slice(0, 1), texts[0], "first")
                else:
                    ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
                held = ids.slice(len(ids) - 1), texts[-1]
                if len(texts) > 1:
                    done = _compare(ids.slice(0, len(ids) - 1), texts[:-1], texts[1:])
                    extra = [pa.nulls(done.num_rows, t) for t in (pa.string(), pa.string(), pa.int32())]
                    yield pa.record_batch([*done.columns, *extra], names=names)
        if held is not None:
            yield edge(*held, "last")

    saved = scratch_dir(spark, "fingerprints")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, f"doc_id {kind}, {COMPARED}, edge_text string, edge string, part int").write.option(
        "compression", "zstd"
    ).parquet(saved)
    done = spark.read.parquet(saved)

    parts = sorted(r["part"] for r in done.where("edge = 'first'").select("part").collect())
    follows = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    first = done.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("edge_text").alias("next_text"))
    last = done.where("edge = 'last'").select("part", "doc_id", "edge_text").join(follows, "part").join(first, "next_part")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _compare(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist())

    finished = last.select("doc_id", "edge_text", "next_text").mapInArrow(finish, f"doc_id {kind}, {COMPARED}")
    return done.where("edge is null").drop("edge_text", "edge", "part").unionByName(finished)
