"""Counts and base scores against plain Python, with one block and with many for each part of the table."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vacantia.llm import language_model


@pytest.mark.parametrize("block_bytes", [16 << 20, 500])
def test_counts_and_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rnd = random.Random(9)
    chain = {w: rnd.sample(range(60), 3) for w in range(60)}
    texts: list[str | None] = [None, "", " \t", "Same words", "same WORDS\x0b"]
    for _ in range(300):
        words = [rnd.randrange(60)]
        for _ in range(rnd.randint(0, 40)):
            words.append(rnd.choice(chain[words[-1] % 60]) if rnd.random() < 0.9 else rnd.randrange(4000))
        texts.append(" ".join(f"W{w}" for w in words))
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for found, held in zip(tokens, held_out, strict=True) if not held for w in found)
    total = sum(counts.values())
    rows = language_model.score_texts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3).cache()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[row.doc_id], len(found), sum(counts[w] > 0 for w in found), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_counting_holds_one_block():
    """A task's memory follows the size of a block, however many blocks its part of the table has."""
    rnd, blocks, words = np.random.default_rng(4), 12, 200_000

    texts = [" ".join(map(str, rnd.integers(0, 10**6, words).tolist())).encode() for _ in range(blocks)]
    batches = [pa.RecordBatch.from_arrays(
        [pa.array([text], pa.binary()), pa.array([0], pa.int32()), pa.array([block], pa.int32())], ["text", "fold", "block"])
        for block, text in enumerate(texts)]
    list(language_model._counted(4)(iter(batches[:1])))
    tracemalloc.start()
    try:
        told = [batch["block"][0].as_py() for batch in language_model._counted(4)(iter(batches))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(told) == set(range(blocks))
    assert peak < 100 * words, peak
