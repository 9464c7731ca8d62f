"""Removing repeated passages takes little memory beside the texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from deliverlens.llm.substring_dedup import group_index, phrases, without_repeats


def test_cutting_texts_takes_a_few_bytes_for_each_of_theirs():
    # Made-up words of 15 letters; the second text repeats the first.
    words = [f"{n:015d}" for n in range(60_000)]
    texts = [" ".join(words[:30_000]), " ".join(words[:30_000]), "", " ".join(words[30_000:])]
    table = pa.table({"text": texts})
    found = phrases(table.column("text"), 50)
    hashes, repeated = group_index(found)
    tracemalloc.start()
    kept, n_words, removed = without_repeats(table, hashes[repeated], found, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert kept.to_pylist() == ["", "", "", texts[3]]
    assert np.array_equal(n_words, [30_000, 30_000, 0, 30_000]) and np.array_equal(removed, [30_000, 30_000, 0, 0])
    assert peak < 12 * sum(map(len, texts))
