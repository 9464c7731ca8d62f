"""Byte-level BPE encoding and decoding of whole text columns.

``encode`` gives the ids that a byte-pair vocabulary assigns to each text
and ``decode`` turns ids back into text.  Merges are found without
replaying them: at each position the longest vocabulary token, found with
an Aho-Corasick automaton, is tried first, and is kept if the vocabulary
would not merge across its border with the token before it.  Such borders
are judged once per pair and remembered in a compatibility table.  If no
token fits, the encoder steps back over the last one, so a word takes time
in proportion to its length.

Texts are encoded in Arrow batches inside the tasks; each Python worker
remembers the ids of recent words in tables of bounded size.  The
vocabulary is a JSON file of the ``tokenizers`` library at a path that
every executor can read.

Null texts count as empty; an empty text has no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from deliverlens.llm.text import blocks, distinct, stretch_hashes, word_spans

#: How byte-level vocabularies cut text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Entries after which a worker forgets its remembered words or pairs.
REMEMBERED = 100_000

#: Words from this many characters on are not remembered.
LONG = 48

#: Stretches of text after which a worker empties its table of them.
STRETCHES = 1_000_000

#: Bytes of text encoded, and stretches hashed, at a time.
ENCODED_BYTES = 4 << 20
HASHED = 1 << 17

_NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and the tables that encoding and decoding need."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        model = spec["model"]
        ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*ids.values(), *special.values()]) + 1
        self.token: list[bytes] = [b""] * size
        for token, i in ids.items():
            self.token[i] = token
        for text, i in special.items():
            self.token[i] = text.encode()
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

        self.born = [-1] * size
        self.halves: list[tuple[int, int]] = [(-1, -1)] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(letters[c] for c in x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = ids[left + right]
            self.merged[ids[left], ids[right]] = rank
            if self.born[whole] < 0:
                self.born[whole], self.halves[whole] = rank, (ids[left], ids[right])

        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = [-1] * size
        for token, i in ids.items():
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), -1)

        self.size = [len(t) for t in self.token]
        self.widest = max(map(len, ids))
        self.offsets = np.zeros(size + 1, np.int64)
        np.cumsum(self.size, out=self.offsets[1:])
        self.letters = np.frombuffer(b"".join(self.token), np.uint8)
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}
        self.forget()

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart when they stand side by side.

        Undoes the merges of both tokens, latest first.  At each moment the
        two parts that touch must not have a merge that comes before the
        merges that used them up; of equal merges the leftmost comes first.
        """
        key = left, right
        known = self.fits.get(key)
        if known is not None:
            return known
        left_until = right_until = _NEVER
        fits = True
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                fits = False
                break
            if self.born[left] < 0 and self.born[right] < 0:
                break
            if self.born[left] > self.born[right]:
                left_until, left = self.born[left], self.halves[left][1]
            else:
                right_until, right = self.born[right], self.halves[right][0]
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        self.fits[key] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given with one letter per byte."""
        found = list(self.automaton.iter_long(word))
        ids = [i for _, i in found]
        fits, before = self.fits, -1
        for token in ids:
            if before >= 0:
                fit = fits.get((before, token))
                if fit is None:
                    fit = self.compatible(before, token)
                if not fit:
                    break
            before = token
        else:
            return ids

        size_of, shorter, end_of_word = self.size, self.shorter, len(word)
        # A search copies all that it is given, so long words are searched piece by piece.
        widest = self.widest if end_of_word > self.widest else 0
        longest = {end + 1 - size_of[i]: i for end, i in found}
        dead: set[int] = set()
        ids = []
        at, token, before = 0, found[0][1], -1
        while at < end_of_word:
            while token >= 0:
                end = at + size_of[token]
                if end not in dead:
                    if before < 0:
                        break
                    fit = fits.get((before, token))
                    if fit or fit is None and self.compatible(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at, before = end, token
                if at < end_of_word:
                    token = longest.get(at, -1)
                    if token < 0:
                        token = longest[at] = next(self.automaton.iter_long(word[at : at + widest]) if widest else self.automaton.iter_long(word, at))[1]
            else:
                dead.add(at)
                token = ids.pop()
                at -= size_of[token]
                before = ids[-1] if ids else -1
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        known, ids = self.words, []
        for word in (text,) if text[0] == " " and text[1:].isalpha() else WORDS.findall(text):
            part = known.get(word)
            if part is None:
                part = self.encode_word(word if word.isascii() else word.encode().decode("latin-1"))
                if len(word) < LONG:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = part
            ids += part
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text, special tokens included."""
        ids: list[int] = []
        for i, part in enumerate(self.special_pattern.split(text) if self.special_pattern else [text]):
            if i % 2:
                ids.append(self.special[part])
            elif part:
                ids += self._encode_plain(part)
        return np.array(ids, "<u4")

    def encode_texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every text of a column, in order; null counts as empty.

        A word and the white space before it have the same ids wherever they
        stand, so each distinct stretch of this kind is encoded once, and the
        texts are put together from a table of stretches.
        """
        for _, _, data, bounds in blocks(column, ENCODED_BYTES):
            if not len(data):
                yield from (np.zeros(0, "<u4") for _ in bounds[1:])
                continue
            cuts = distinct(np.concatenate([word_spans(data, bounds)[1], bounds]))
            hashes = np.concatenate(
                [
                    stretch_hashes(data[cuts[i] : cuts[min(i + HASHED, len(cuts) - 1)]], cuts[i : min(i + HASHED, len(cuts) - 1)] - cuts[i])
                    for i in range(0, len(cuts) - 1, HASHED)
                ]
            )
            kinds, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            places = self._places(kinds, first, data, cuts)
            starts, sizes = self.starts[places], self.counts[places]
            odd = np.flatnonzero(sizes[which] < 0)
            sizes = np.maximum(sizes, 0)[which]
            ends = np.cumsum(sizes)
            ids = np.repeat(starts[which] - ends + sizes, sizes)
            ids += np.arange(len(ids))
            ids = self.pool[ids]
            of_text = np.searchsorted(cuts, bounds)
            by_hand = set((np.searchsorted(of_text, odd, side="right") - 1).tolist())
            raw, hits = data.tobytes() if self.special else b"", []
            for token in map(str.encode, self.special):
                at = raw.find(token)
                while at >= 0:
                    hits.append(at)
                    at = raw.find(token, at + 1)
            by_hand.update((np.searchsorted(bounds, hits, side="right") - 1).tolist())
            ends = np.concatenate([[0], ends])[of_text]
            for i in range(len(bounds) - 1):
                if i in by_hand:
                    yield self.encode(data[bounds[i] : bounds[i + 1]].tobytes().decode())
                else:
                    yield ids[ends[i] : ends[i + 1]]

    def _places(self, kinds: np.ndarray, first: np.ndarray, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Rows of the table of stretches, after adding those that it lacks.

        A stretch that ends in other white space than its neighbour begins
        with can't be encoded alone; its count is -1.
        """
        if len(self.hashes) > STRETCHES:
            self.forget()
        places = np.minimum(np.searchsorted(self.hashes, kinds), len(self.hashes) - 1)
        missing = np.flatnonzero(self.hashes[places] != kinds)
        if len(missing):
            ids, counts = array("I"), []
            for i in first[missing]:
                stretch = data[cuts[i] : cuts[i + 1]].tobytes().decode()
                if stretch[-1].isspace() and stretch[-1] not in " \t\n\v\f\r":
                    counts.append(-1)
                else:
                    part = self._encode_plain(stretch)
                    ids.extend(part)
                    counts.append(len(part))
            counts = np.array(counts)
            starts = np.cumsum(np.maximum(counts, 0)) - np.maximum(counts, 0) + len(self.pool)
            self.pool = np.concatenate([self.pool, np.frombuffer(ids, "<u4")])
            at = np.searchsorted(self.hashes, kinds[missing])
            self.hashes = np.insert(self.hashes, at, kinds[missing])
            self.starts = np.insert(self.starts, at, starts)
            self.counts = np.insert(self.counts, at, counts)
            places = np.searchsorted(self.hashes, kinds)
        return places

    def forget(self) -> None:
        """Empties the table of stretches."""
        self.hashes = np.full(1, 2**64 - 1, np.uint64)
        self.starts, self.counts = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.pool = np.zeros(0, "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids, by their places in the table of all tokens' bytes."""
        tokens = ids.astype(np.int64)
        starts, sizes = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes)
        places += np.arange(len(places))
        return self.letters[places].tobytes().decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per Python worker."""
    return Vocabulary(path)


def default_vocabulary() -> str:
    """The 50,000-merge byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``id_column``, ``ids`` (binary, little-endian unsigned 32-bit) and ``n_tokens``.

    One row per input row; null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            ids = [x.tobytes() for x in vocab.encode_texts(batch.column(1))]
            yield pa.record_batch(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                names=[id_column, "ids", "n_tokens"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, ids binary, n_tokens bigint")


def decode(encoded: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """Columns ``id_column`` and ``text`` from the ``ids`` of ``encode``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            texts = [vocab.decode(np.frombuffer(ids.as_py() or b"", "<u4")).decode() for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=[id_column, "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(run, f"`{id_column}` {kind}, text string")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Per document: number of ids, digest of the ids, digest of the text decoded from them.

    Encodes and decodes in one pass, so neither ids nor texts leave the task.
    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``
    (lower-case hex).  A null or empty text has 0 ids and the digest of nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for ids in vocab.encode_texts(batch.column(1)):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
                of_texts.append(hashlib.sha256(vocab.decode(ids)).hexdigest())
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
