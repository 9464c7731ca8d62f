"""Removal of passages that occur more than once in a corpus.

Every window of ``width`` consecutive words is hashed, and all words of
windows whose hash occurs more than once are removed.  This takes the place
of a relative Lempel-Ziv parse: no factor is matched against an earlier text
or extended.  A passage of ``width`` words or more repeats exactly if all its
windows do, so the same words are found, and where the other copy stands isn't
needed.  The index of hashes is dealt out in blocks by hash.

Documents are dealt into groups of about ``GROUP_BYTES``.  A group sends
each block the distinct phrases it has there, sorted and packed, and gets
back one bit for each: whether another group has it too.  So a passage
that a third of all documents share still counts once per group, and no
text is moved more than once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from deliverlens.llm.text import blocks, inside_texts, shingle_hashes, text_bytes, word_hashes, word_spans

#: Text in a group of documents and in the share of the corpus that a block of the index covers.
GROUP_BYTES, BLOCK_BYTES = 6 << 20, 8 << 20


def phrases(column: pa.Array, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts, the fingerprint of each phrase inside one text and its first word."""
    out, before = [], 0
    for _, _, data, bounds in blocks(column):
        starts, _, word_bounds = word_spans(data, bounds)
        hashes = shingle_hashes(word_hashes(data, starts), width)
        at = np.flatnonzero(inside_texts(word_bounds, width)[: len(hashes)])
        out.append((hashes[at], at + before))
        before += len(starts)
    return out


def group_index(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints of a group, sorted, and whether each occurs more than once in it."""
    every = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
    every.sort()
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
    return every[starts], np.diff(np.append(starts, len(every))) > 1


def packed(hashes: np.ndarray) -> bytes:
    """Sorted fingerprints as differences, in as few bytes each as the largest needs."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    width = (int(steps[1:].max(initial=0)).bit_length() + 7) // 8 or 1
    return hashes[:1].tobytes() + bytes([width]) + steps[1:].view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The fingerprints that ``packed`` was given."""
    steps = np.frombuffer(data, np.uint8, offset=9).reshape(-1, data[8])
    out = np.zeros((len(steps) + 1, 8), np.uint8)
    out[0] = np.frombuffer(data, np.uint8, 8)
    out[1:, : data[8]] = steps
    return np.cumsum(out.view(np.uint64).ravel(), dtype=np.uint64)


def block_runs(hashes: np.ndarray, count: int) -> dict[int, slice]:
    """Where each of ``count`` blocks of equal ranges has its share of sorted fingerprints; blocks without any are left out."""
    of = (hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]])[: len(of)]).tolist()
    return {int(of[first]): slice(first, end) for first, end in zip(starts, [*starts[1:], len(of)])}


def without_repeats(table: pa.Table, repeated: np.ndarray, found: list, width: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words of phrases in ``repeated`` (sorted), and the words and removed words of each."""
    data, bounds = text_bytes(table.column("text"))
    starts, _, word_bounds = word_spans(data, bounds)
    cover = np.zeros(len(starts) + 1, np.int64)
    for hashes, at in found:
        if len(repeated) and len(hashes):
            near = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
            at = at[repeated[near] == hashes]
            cover[at] += 1
            cover[at + width] -= 1
    removed = np.cumsum(cover)[:-1] > 0
    gone = np.concatenate([[0], np.cumsum(removed)])[word_bounds]

    # A removed word takes the white space after it along.
    mark = np.zeros(len(data) + 1, np.int8)
    text_ends = bounds[np.searchsorted(word_bounds, np.arange(len(starts)), side="right")]
    following = np.minimum(np.append(starts[1:], len(data))[: len(starts)], text_ends)
    np.add.at(mark, starts[removed], 1)
    np.add.at(mark, following[removed], -1)
    kept = np.cumsum(mark[:-1], dtype=np.int8) == 0
    new_bounds = bounds - np.concatenate([[0], np.cumsum(np.where(removed, following - starts, 0))])[word_bounds]
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(new_bounds.astype(np.int64)), pa.py_buffer(data[kept].tobytes()))
    return texts, np.diff(word_bounds), np.diff(gone)


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` without the words of any phrase of ``width`` words that also starts elsewhere.

    Phrases are sequences of words between white space, compared as they
    are; a repeat in the same document counts.  All occurrences are
    removed, judged on the input.  ``docs`` has ``doc_id`` and ``text``;
    all rows and columns are kept, with ``text`` changed (null stays null)
    and ``n_words`` and ``n_removed`` added or replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    group = "_group"
    while group in docs.columns:
        group += "_"
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, parts = -(-size // GROUP_BYTES) or 1, -(-size // BLOCK_BYTES) or 1
    dealt = docs.withColumn(group, F.expr(f"pmod(xxhash64(doc_id, text), {groups})")).repartition(groups, group)

    def index(table: pa.Table) -> pa.Table:
        hashes, _ = group_index(phrases(table.column("text"), width))
        own = block_runs(hashes, parts)
        return pa.table(
            {
                "_group": pa.array([table.column(group)[0].as_py()] * len(own), pa.int64()),
                "part": pa.array(list(own), pa.int64()),
                "hashes": pa.array([packed(hashes[run]) for run in own.values()], pa.binary()),
            }
        )

    def compare(table: pa.Table) -> pa.Table:
        lists = [unpacked(x.as_py()) for x in table.column("hashes")]
        every = np.concatenate(lists)
        every.sort()
        shared = every[1:][every[1:] == every[:-1]]
        bits = []
        for own in lists:
            near = np.minimum(np.searchsorted(shared, own), max(len(shared) - 1, 0))
            bits.append(np.packbits(shared[near] == own if len(shared) else np.zeros(len(own), bool)).tobytes())
        return table.drop_columns("hashes").append_column("bits", pa.array(bits, pa.binary()))

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        found = phrases(table.column("text"), width)
        hashes, repeated = group_index(found)
        own = block_runs(hashes, parts)
        for part, bits in zip(replies.column("part").to_pylist(), replies.column("bits").to_pylist()):
            run = own[part]
            repeated[run] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=run.stop - run.start).astype(bool)
        texts, words, removed = without_repeats(table, hashes[repeated], found, width)
        old = table.column("text").combine_chunks()
        if old.null_count:
            texts = pa.compute.if_else(old.is_null(), None, texts)
        place = table.schema.get_field_index("text")
        return (
            table.set_column(place, "text", texts.cast(old.type))
            .drop_columns(group)
            .append_column("n_words", pa.array(words))
            .append_column("n_removed", pa.array(removed))
        )

    sent = dealt.groupBy(group).applyInArrow(index, "_group bigint, part bigint, hashes binary")
    replies = sent.groupBy("part").applyInArrow(compare, "_group bigint, part bigint, bits binary")
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return dealt.groupBy(group).cogroup(replies.groupBy("_group")).applyInArrow(remove, schema)
