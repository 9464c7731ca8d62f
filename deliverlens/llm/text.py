"""Words and shingles of whole Arrow text columns as 64-bit fingerprints.

Inside a task, texts arrive as Arrow batches.  These helpers find the
words of all texts of a batch at once on the underlying UTF-8 bytes and
hash them with numpy, without a Python object per word.  A word is a
maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, unless another table of letters is given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; longer texts are taken whole.
BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_SHINGLE = _U(0xD6E8FEB86659FD93)
_SHINGLE_INVERSE = _U(pow(int(_SHINGLE), -1, 1 << 64))

#: A random odd number for every byte value that belongs to words and 0 for those between words.
EVERY = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
WORDS = EVERY.copy()
WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: The same with A-Z counted as a-z.
FOLDED = WORDS.copy()
FOLDED[65:91] = WORDS[97:123]
#: The same with words made of letters, digits and non-ASCII characters only.
LETTERS = FOLDED.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1 modulo 2**64, kept for the next call."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        have[0] = 1
        _powers[int(base)] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; numpy sorts integers much faster than it hashes them."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n+1 bounds of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, end row, bytes, bounds."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(bounds) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def word_spans(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the n+1 word bounds of the texts."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    inside = (letters != 0)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, letters: np.ndarray = WORDS) -> np.ndarray:
    """A fingerprint of every word that begins at ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = letters[data]
    values *= powers(_BASE, len(values))
    return mix(np.add.reduceat(values, starts) * powers(_BASE_INVERSE, len(values))[starts])


def stretch_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A fingerprint of the bytes from each start to the next, white space included."""
    return word_hashes(data, starts, EVERY)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of all runs of ``width`` consecutive words, across text bounds too."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    if width <= 8:
        out = words[: len(words) - width + 1].copy()
        for i in range(1, width):
            out *= _SHINGLE
            out += words[i : len(words) - width + 1 + i]
        return mix(out)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_SHINGLE, len(words)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(_SHINGLE_INVERSE, len(words))[: len(words) - width + 1])


def inside_texts(word_bounds: np.ndarray, width: int) -> np.ndarray:
    """Whether each run of ``width`` words, by its first word, stays in one text."""
    total = int(word_bounds[-1])
    ok = np.ones(max(0, total - width + 1), dtype=bool)
    if len(ok):
        cuts = word_bounds[1:-1]
        marks = np.zeros(total + 1, np.int32)
        np.add.at(marks, np.maximum(cuts - width + 1, 0), 1)
        np.add.at(marks, cuts, -1)
        ok = np.cumsum(marks)[: len(ok)] == 0
    return ok
