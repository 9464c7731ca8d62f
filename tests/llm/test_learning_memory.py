"""Learning from a share of the labelled texts takes little memory beside their features."""

import tracemalloc

import numpy as np
import pyarrow as pa

from deliverlens.llm.toxicity import Rates, _trainer


def test_features_of_all_texts_are_not_copied():
    # Made-up texts of 400 words, each with about three features: itself, and its pairs with the next two.
    words = np.random.default_rng(5).integers(100_000, 1_000_000, (4_000, 400)).astype(str)
    texts = pa.table({"doc_id": np.arange(4_000), "text": [" ".join(x) for x in words], "label": np.arange(4_000) % 2})
    start = pa.table({"feature": np.zeros(1, np.int64), "z": np.zeros(1), "n": np.zeros(1)})
    tracemalloc.start()
    learned = _trainer(Rates())(texts, start)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    _, repeats = np.unique(np.concatenate([np.unique(x) for x in words]), return_counts=True)
    assert len(learned) == 1 + (repeats >= 3).sum()
    assert peak < 3 * 8 * 3 * words.size
