"""Corpus operators against brute force, on small tables made up here."""

import hashlib
import json
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deliverlens.llm import bpe, fingerprints, licenses, near_dedup, packing, substring_dedup, tool_calls, toxicity, vector_search, warc
from deliverlens.operators.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, piece string, _group string"


def texts() -> list[str | None]:
    """Made-up texts: null, empty, white space, repeats, near copies, shared passages and one long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(120).split(" "), prose(60)
    near = [" ".join(base[:i] + [word()] + base[i + 1 :]) for i in range(0, 120, 6)]
    shared = [f"{prose(20)}\n{passage} {prose(15)}" for _ in range(6)]
    odd = [None, "", "  \n\t", "one", "one", "ONE", "a b c", "a  b\tc", "日本語  x", "<|endoftext|> is text", "🙂" * 30]
    return odd + [" ".join(base)] * 3 + near + shared + [prose(5000), prose(4), passage] + [prose(rng.randint(1, 80)) for _ in range(20)]


@pytest.fixture(scope="module")
def rows():
    return dict(enumerate(texts(), 3))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, None, None, "x", "y", "z") for i, t in rows.items()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_encoding_equals_the_library(docs, nothing, rows, library):
    for r in bpe.round_trip(docs, bpe.default_vocabulary()).collect():
        ids = np.array(library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids, "<u4")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(ids.tobytes()), sha((rows[r.doc_id] or "").encode()))
    encoded = bpe.encode(docs, bpe.default_vocabulary())
    assert {r.doc_id: r.text for r in bpe.decode(encoded, bpe.default_vocabulary()).collect()} == {i: t or "" for i, t in rows.items()}
    assert bpe.round_trip(nothing, bpe.default_vocabulary()).count() == 0


def test_encoding_of_random_strings(library):
    rng, vocab = random.Random(1), bpe.vocabulary(bpe.default_vocabulary())
    parts = ["a", "th", "ing", " ", "  ", "\n", "\t", "'s", "é", "日", "12", "!!", "aaaa", " ", "\x1c", "<|endoftext|>", "The", "\r\n"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(made, vocab.encode_texts(pa.array(made))):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("part", ["ab", "<|endoftext|>", "日本", "a"])
def test_encoding_time_grows_with_length(library, part):
    """Made-up texts of one long word, or of special tokens, at 20,000 and 320,000 parts."""
    vocab, took = bpe.vocabulary(bpe.default_vocabulary()), []
    for parts in (20_000, 320_000):
        started = time.process_time()
        ids = next(vocab.encode_texts(pa.array([part * parts])))
        took.append(time.process_time() - started)
        if parts == 20_000:
            assert ids.tolist() == library.encode(part * parts, add_special_tokens=False).ids
    assert took[1] < 16 * 4 * max(took[0], 0.02)


def test_packing_places_every_token_once(docs, nothing, rows, library):
    packed = packing.pack_documents(docs, bpe.default_vocabulary(), capacity=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for i, text in rows.items():
        at = 0
        for number, (piece, start, length) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (number, at) and (number == 0 or length == 64)
            at += length
        assert at == len(library.encode(text or "", add_special_tokens=False).ids) + 1
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 64 + 1
    assert packing.pack_documents(nothing, bpe.default_vocabulary()).count() == 0


@pytest.mark.parametrize("counts, best", [({}, 0), ({10: 3}, 3), ({6: 2, 4: 2}, 2), ({5: 5}, 3), ({7: 1, 6: 1, 3: 1, 2: 2}, 2), ({8: 3, 1: 6}, 3)])
def test_plan_is_optimal_on_small_cases(counts, best):
    used = {s + k for _, _, bins, _, s, _ in packing.plan(counts, 10) for k in range(bins)}
    assert len(used) == best


def test_near_duplicates_equal_brute_force(docs, nothing, rows):
    for width in (4, 5):
        sets = {}
        for i, text in rows.items():
            words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
            sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        group = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                        group[a] = min(group[a], group[b])
        found = near_dedup.near_duplicates(docs, width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_family_in_several_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_dedup.near_duplicates(docs, 4).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 4)
    monkeypatch.setattr(near_dedup, "CELL_SHINGLES", 50)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs, 4).collect()} == whole


def test_sets_that_share_only_a_band_make_no_family(spark):
    """Made-up signatures: 40 that agree on one band only, and a chain of 12 in which each is like the next."""
    rng = np.random.default_rng(5)
    apart = rng.integers(0, 1 << 16, (40, near_dedup.REGISTERS), dtype=np.uint16)
    apart[:, : near_dedup.BAND_REGISTERS] = 7
    chain = np.repeat(rng.integers(0, 1 << 16, (1, near_dedup.REGISTERS), dtype=np.uint16), 12, axis=0)
    for i in range(1, 12):
        chain[i:, 12 * i : 12 * i + 12] = rng.integers(0, 1 << 16, 12)
    rows = [(i, s.tobytes()) for i, s in enumerate([*apart, *chain])]
    found = components(near_dedup.candidates(spark.createDataFrame(rows, "id bigint, signature binary"), 0.8)).collect()
    assert {r.id: r.component for r in found} == {i: 40 for i in range(40, 52)}


def test_columns_of_the_caller_are_kept(spark):
    """Made-up rows with columns named like those that the operators use inside."""
    rows = [(1, "a b c d e f g", 5, "g", 9), (2, "a b c d e f g", 6, "h", 8), (None, None, 7, "i", 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, row_id int, _group string, family int")
    assert sorted(map(tuple, near_dedup.drop_near_duplicates(table).collect()), key=str) == sorted([rows[0], rows[2]], key=str)
    kept = substring_dedup.remove_repeats(table).select(table.columns).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20, 40)] + [(99, i) for i in range(50, 70)] + [(5, 5), (3, 4), (4, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 20 for i in range(20, 41)} | {i: 50 for i in [*range(50, 70), 99]} | {3: 3, 4: 3}


@pytest.mark.parametrize("group_bytes", [2000, 1 << 20])
def test_repeats_equal_brute_force(docs, nothing, rows, monkeypatch, group_bytes):
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", group_bytes)
    words = {i: WORD.findall(t or "") for i, t in rows.items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, 35).collect()}
    assert set(found) == set(rows)
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert WORD.findall(found[i].text or "") == [x for j, x in enumerate(w) if j not in gone]
        assert gone or found[i].text == rows[i]
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_toxicity_on_held_out_rows(spark, nothing):
    """Made-up texts in which one of two made-up words marks label 1."""
    rng = random.Random(2)
    data = []
    for i in range(1200):
        label = i % 4 == 0
        words = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(3, 60))]
        if label:
            words.insert(rng.randrange(len(words)), rng.choice(["Zork!", "plugh,"]))
        data.append((i, " ".join(words), int(label)))
    table = spark.createDataFrame(data, "doc_id bigint, text string, toxic int")
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(1, None)], "doc_id bigint, toxic int"))
    model = toxicity.fit(table, labels.where(~toxicity.held_out()))
    scored = toxicity.score(table, model).where(toxicity.held_out()).collect()
    assert sum(r.predicted == r.toxic for r in scored) >= 0.97 * len(scored) > 200
    odd = toxicity.score(spark.createDataFrame([(1, None, "old"), (2, "", "old")], "doc_id bigint, text string, score string"), model)
    assert len({r.score for r in odd.collect()}) == 1
    unlearned = toxicity.fit(nothing, labels)
    assert [r.score for r in toxicity.score(table.limit(1), unlearned).collect()] == [0.5]


def test_toxicity_learns_words_of_few_texts(spark):
    """Made-up texts: 12 of 4,000 have label 1, and each of two made-up words marks six of them."""
    rng = random.Random(3)
    data = [(i, " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(8)) + (f" {('zork', 'plugh')[i % 2]}" if i < 12 else ""), int(i < 12)) for i in range(4000)]
    table = spark.createDataFrame(data, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"))
    unseen = spark.createDataFrame([("a bb zork ccc",), ("dd plugh e",), ("a bb ccc dd e",)], "text string")
    found = {r.text: r.score for r in toxicity.score(unseen, model).collect()}
    assert min(found["a bb zork ccc"], found["dd plugh e"]) > 5 * found["a bb ccc dd e"]


def test_fingerprints_tell_edits_from_other_texts(docs, nothing, rows):
    order = sorted(rows)
    following = dict(zip(order, order[1:] + order[:1]))
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert set(found) == set(rows)
    for i, r in found.items():
        text, after = rows[i] or "", rows[following[i]] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited.encode()))
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited) and 0 <= r.near_next <= 1
    assert {len({rows[i] or "" for i in found if found[i].fingerprint == f}) for f in {r.fingerprint for r in found.values()}} == {1}
    long = max(found.values(), key=lambda r: r.n_chars)
    # The next text is short, so the edited one is half as long: 2 * 0.5 / (1 + 0.5).
    assert long.near_edited == pytest.approx(2 / 3, abs=0.02) and long.near_next < 0.05
    changed = fingerprints.changed_leaves(long.fingerprint, long.edited_fingerprint)
    leaves = sum(len(s) // fingerprints.DIGITS - 1 for s in long.fingerprint.split(".")[1:])
    # The first half is as it was.
    assert leaves > 500 and min(changed) > 0.47 * leaves and fingerprints.changed_leaves(long.fingerprint, long.fingerprint) == []
    assert fingerprints.compare_with_edits(nothing).count() == 0


@pytest.mark.parametrize("text", ["x" * 2000, "日本語" * 700, "".join(random.Random(4).choices("abcdefgh日本語", k=2000)), " ".join(map(str, range(500)))])
def test_one_changed_letter_changes_few_leaves(text):
    """Made-up texts, three of them without spaces."""
    changed = text[:1000] + "é" + text[1001:]
    left, right = fingerprints.fingerprints(pa.array([text, changed]))
    assert left != right and 0.9 < fingerprints.likeness(left, right) < 1
    # A leaf of a repeated pattern still stands elsewhere in the other text.
    assert len(fingerprints.changed_leaves(left, right)) <= 4


def test_sections_of_one_order_make_one_root():
    """Made-up lines: moved ones keep their leaves but not the root."""
    lines = [f"line {i}\n" for i in range(200)]
    left, right = fingerprints.fingerprints(pa.array(["".join(lines), "".join(lines[100:] + lines[:100])]))
    assert left.split(".")[0] != right.split(".")[0] and fingerprints.likeness(left, right) == 1.0


def test_archives_round_trip(spark, tmp_path):
    long, other = "<p>é</p>" * 300, "x" * 999
    html = {1: long, 2: long, 3: None, 4: "", 5: other, 6: other, 7: long, 8: "a\r\n\r\nb"}
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://a.example/{i}", h, "z") for i, h in html.items()], "page_id bigint, url string, html string, refers string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path / "a"))).collect()}
    assert set(found) == set(html)
    for i, r in found.items():
        data = (html[i] or "").encode()
        revisit = i in (1, 2)
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(data), hashlib.sha1(data).hexdigest(), None)
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", 7, None) if revisit else ("response", None, data))
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_every_row_of_a_page_keeps_its_payload(spark):
    """Made-up rows: repeated and null page ids, of which only some payloads have a newer copy."""
    old, new, other = "<p>old</p>" * 200, "<p>new</p>" * 200, "<p>other</p>" * 200
    rows = [(1, old), (1, new), (1, new), (2, new), (None, new), (None, other), (3, other), (3, other)]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id bigint, url string, html string").repartition(3)
    found = Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_round_trip(pages).collect())
    sha1 = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert found == Counter((i, sha1(h), "revisit" if (i, h) == (1, new) else "response", 2 if (i, h) == (1, new) else None) for i, h in rows)


def test_compressed_dictionary_is_read():
    known = warc.zstandard.ZstdCompressionDict(b"text of earlier records " * 50, dict_type=warc.zstandard.DICT_TYPE_RAWCONTENT)
    content = warc.zstandard.ZstdCompressor().compress(known.as_bytes())
    frame = warc.zstandard.ZstdCompressor(dict_data=known).compress(b"text of earlier records and more")
    archive = warc.struct.pack("<II", warc.DICTIONARY_FRAME, len(content)) + content + frame
    assert list(warc.frames(pa.BufferReader(archive))) == [b"text of earlier records and more"]


def test_broken_records_are_reported():
    raw = warc.record(1, "http://a.example", b"text", None)
    assert warc.parse(raw)["problem"] is None
    for broken in (b"", raw.replace(b"WARC/1.1", b"WORC/1.1"), raw.replace(b"WARC-Date", b"WARC-Dote"), raw[:-1], raw.replace(b"text\r", b"tixt\r")):
        assert warc.parse(broken)["problem"]


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 16)
    monkeypatch.setattr(vector_search, "QUERIES", 4)
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 5).tolist() for i in range(120)}
    vectors = {i: [x / 256 for x in v] for i, v in vectors.items()} | {7: None, 10: [None] * 5, 11: [float("nan")] * 5, 12: [0.1, float("inf")], 13: [0.5]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.top_k(table, F.col("vec_id") % 10 == 0).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    valid = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v)}
    assert set(found) == {i for i in valid if i % 10 == 0}
    for q, rows in found.items():
        scores = sorted((-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q)[:5]
        assert sorted(rows) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_top_k_of_repeated_rows(spark):
    """Made-up vectors: every row twice, and one id with two vectors."""
    rows = [(i, [float(i % 7), 1.0]) for i in range(20)] * 2 + [(3, [-9.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(3)
    once = spark.createDataFrame(rows[:20], "vec_id bigint, embedding array<double>")
    found = lambda t: sorted(map(tuple, vector_search.top_k(t, F.col("vec_id") % 10 == 0).collect()))
    assert found(table) == found(once) and len(found(once)) == 10


def test_license_notices(spark, nothing):
    notice = "This work is licensed under the GNU General Public License, version 3."
    data = [(1, "words before it " * 40 + notice + " and after"), (2, "THIS work, is licensed under the GNU general public license version 3"), (3, "This work is licensed under nothing at all"),
            (4, None), (5, ""), (6, "Released under the MIT License. " * 3), (7, notice + " Licensed under CC BY-NC 4.0.")]
    found = licenses.find_notices(spark.createDataFrame(data, "doc_id bigint, text string"), licenses.default_notices(spark)).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(1, "GPL-3.0", 120), (2, "GPL-3.0", 0), (6, "MIT", 0), (7, "GPL-3.0", 0), (7, "CC-BY-NC-4.0", 12)}
    assert licenses.find_notices(nothing, licenses.default_notices(spark)).count() == 0
    assert licenses.find_notices(spark.createDataFrame(data, "doc_id bigint, text string"), licenses.default_notices(spark).limit(0)).count() == 0


def test_short_notices_and_headers(spark):
    gnu = "it and/or modify it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        1: "© 2020 Someone. All rights reserved.", 2: "All rights, reserved seats", 3: "small rights reserved", 4: "// SPDX-License-Identifier: MIT\nint x;", 5: "SPDX-License-Identifier: GPL-3.0",
        6: gnu.format("", 3), 7: gnu.format("Lesser ", 3), 8: gnu.format("", 2), 9: gnu.format("Affero ", 3), 10: gnu.format("Lesser ", "2.1"),
        11: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", 12: "SPDX-License-Identifier: MITRE",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {(r.doc_id, r.license, r.first_word) for r in licenses.find_notices(docs, licenses.default_notices(spark)).collect()}
    assert found == {
        (1, "All rights reserved", 2), (2, "All rights reserved", 0), (4, "MIT", 0), (5, "GPL-3.0", 0),
        (6, "GPL-3.0", 5), (7, "LGPL-3.0", 5), (8, "GPL-2.0", 5), (9, "AGPL-3.0", 5), (10, "LGPL-2.1", 5), (11, "ISC", 0),
    }


def test_tool_calls_are_linked_and_ordered(spark):
    """Made-up chat turns with every kind of mistake."""
    call = lambda i, args, after=None, name="add": (i, name, args, after)
    messages = [
        (1, 0, None, [call("c", '{"b":2,"a":1}', "b"), call("b", '{"a":1.5,"b":"x"}', "a"), call("a", '{"b":1,"a":{"z":1,"y":[2]}}')], None),
        (1, 1, "3", None, "a"), (1, 2, "4", None, "b"), (1, 3, "5", None, "b"), (1, 4, "6", None, "lost"),
        (2, 0, None, [call("x", "[1]", "y"), call("y", None, "x"), call("z", '{"a":1,"b":2,"c":3}', "gone"), call(None, "{}"), call("w", "{}", None, "sub")], None),
        (2, 1, None, None, None),
    ]
    schema = "conv_id bigint, turn bigint, text string, tool_calls array<struct<id: string, name: string, arguments: string, after: string>>, tool_call_id string"
    tools = spark.createDataFrame([("add", '{"properties":{"a":{"type":"number"},"b":{"type":"integer"}},"required":["a","b"],"additionalProperties":false}')], "name string, parameters string")
    found = tool_calls.link_tool_calls(spark.createDataFrame(messages, schema), tools).collect()
    assert [(r.conv_id, r.call_id, r.level) for r in found] == [(1, "a", 0), (1, "b", 1), (1, "c", 2), (1, "lost", None), (2, "w", 0), (2, "z", 0), (2, "x", None), (2, "y", None)]
    said = {r.call_id: set(r.problems) for r in found}
    assert said == {
        "a": {"a has the wrong type"}, "b": {"repeated result", "b has the wrong type"}, "c": {"no result"}, "lost": {"result without a call"},
        "w": {"no result", "unknown tool"}, "z": {"no result", "unexpected c"},
        "x": {"no result", "needs itself", "arguments are not a JSON object"}, "y": {"no result", "needs itself", "arguments are not a JSON object"},
    }
    assert found[0].json == '{"arguments":{"a":{"y":[2],"z":1},"b":1},"id":"a","name":"add","result":"3"}'
    assert tool_calls.link_tool_calls(spark.createDataFrame([], schema), tools).count() == 0


def test_arguments_are_checked_at_every_level(spark):
    """Made-up calls of one tool whose schema nests, each with one mistake or none."""
    schema = {
        "type": "object", "required": ["size"], "additionalProperties": False,
        "properties": {
            "size": {"enum": ["small", "large", 3]},
            "note": {"type": ["string", "null"], "maxLength": 5},
            "share": {"type": "number", "minimum": 0, "exclusiveMaximum": 1},
            "items": {"type": "array", "minItems": 1, "items": {"type": "object", "required": ["id"], "properties": {"id": {"type": "integer"}, "tags": {"items": {"type": "string"}}}}},
        },
    }
    cases = {
        '{"size":"small","note":null,"share":0,"items":[{"id":1,"tags":["a"]}]}': [],
        '{"size":3}': [],
        '{"size":"huge"}': ["size is not an allowed value"],
        '{"size":3,"note":1234567}': ["note has the wrong type"],
        '{"size":3,"share":"7"}': ["share has the wrong type"],
        '{"size":3,"note":"longer"}': ["note has the wrong length"],
        '{"size":3,"share":1}': ["share is out of range"],
        '{"size":3,"share":-0.5}': ["share is out of range"],
        '{"size":3,"items":[]}': ["items has the wrong length"],
        '{"size":3,"items":[{"id":1},{"id":"x"}]}': ["items[1].id has the wrong type"],
        '{"size":3,"items":[{"tags":["a",2]}]}': ["items[0].tags[1] has the wrong type", "missing items[0].id"],
        '{"items":[{"id":1}],"extra":1}': ["missing size", "unexpected extra"],
        "[1,2]": ["arguments are not a JSON object"],
        "no json": ["arguments are not a JSON object"],
    }
    calls = [(f"{i:02}", "pick", text, None) for i, text in enumerate(cases)]
    kind = "conv_id bigint, turn bigint, text string, tool_calls array<struct<id: string, name: string, arguments: string, after: string>>, tool_call_id string"
    messages = spark.createDataFrame([(1, 0, None, calls, None)] + [(1, 1, "done", None, c[0]) for c in calls] + [(None, 0, None, [("lone", "pick", '{"size":3}', None)], None)], kind)
    tools = spark.createDataFrame([("pick", json.dumps(schema)), ("other", "no schema"), ("none", None)], "name string, parameters string")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(messages, tools).collect()}
    for (call_id, _, text, _), problems in zip(calls, cases.values()):
        assert (text, sorted(found[call_id].problems)) == (text, problems)
        assert found["lone"].problems == ["no result"]
        assert json.loads(found[call_id].json)["arguments"] == (text if text == "no json" else json.loads(text))
