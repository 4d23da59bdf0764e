"""Text operators against plain Python that tries everything; all texts and vectors are made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vacantia.llm.contamination import leaked_items
from vacantia.llm.embedding_links import link_embeddings
from vacantia.llm.personal_data import pattern_spans
from vacantia.llm.sharding import document_shards


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, holds) in enumerate(kinds)
             for m in re.finditer(pattern, text) if holds(m.group())]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_personal_data_patterns(spark):
    rnd = random.Random(3)
    parts = ["a", "b.c", "@", "@", ".", ".com", "-", " ", "_", "%", "+", "+1", "(", ")", "é", "🙂", "\n", "7", "42", "255.", "256.", "1.1.1.1",
             "4111 1111 1111 1111", "4111-1111-1111-1111", "411111111111", "0" * 12, "555 0143"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 14))) for _ in range(4000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pattern_spans(F.col("text")).alias("spans")).collect()
    wrong = [(r.text, plain_spans(r.text)) for r in rows if [(s.start, s.kind, s.end) for s in r.spans] != plain_spans(r.text)]
    assert not wrong, wrong[:3]
    assert {s.kind for r in rows for s in r.spans} == {"email", "ip", "card", "phone"}


def test_shards_hold_every_document_once(spark, tmp_path):
    texts = [None, "", "é" * 5, "same", "same", *(f"text {i} " * (i % 7) for i in range(3000))]
    rows = [(i or None, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = document_shards(spark, str(tmp_path)).collect()
    sizes = {i: (len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for i, text in rows}
    assert len(got) == len(rows) and {r.doc_id: (r.size, r.text_crc32) for r in got} == sizes
    for shard in range(24):
        held = sorted(r.slot for r in got if r.shard == shard)
        assert held == list(range(len(held))) and 60 < len(held) < 200
    moved = [r for r in got if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {24} and 60 < len(moved) < 200
    in_order = [r.doc_id or 0 for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.shard == 0]
    assert in_order != sorted(in_order)


def test_links_of_vectors_near_the_threshold(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 64))
    noise = rng.normal(size=(1800, 64)) * rng.uniform(0.05, 0.2, size=(1800, 1))
    vectors = (centres[np.arange(1800) % 60] + noise).astype(np.float32)
    labels = rng.integers(0, 2, 1800)
    rows = [(i, vector.tolist(), int(label)) for i, (vector, label) in enumerate(zip(vectors, labels, strict=True))]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = (exact @ exact.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    links = linked.sum(axis=1)
    found = np.array([got[i].n_links for i in range(1800)])
    assert links.sum() > 2000 and (found <= links).all()
    assert found.sum() >= 0.999 * links.sum()


def runs(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a: list[str], b: list[str]) -> float:
    one, other = runs(a), runs(b)
    return sum((one & other).values()) / sum((one | other).values())


def edited(rnd: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(out))
        kind = rnd.randrange(3)
        out[at:at + (kind != 0)] = [f"new{rnd.randrange(99)}"] if kind < 2 else []
    return out


def test_edited_benchmark_passages(spark):
    """Every window as long as an item is tried; items have one to 220 words, and some repeat theirs."""
    rnd = random.Random(8)
    lexicon = [f"{'abcdefgh'[i % 8] * (1 + i % 5)}{i}" for i in range(300)]
    items = [[rnd.choice(lexicon[:rnd.choice([6, 300])]) for _ in range(size)] for size in (1, 4, 5, 9, 24, 40, 60, 90, 130, 220) for _ in range(3)]
    documents = []
    for item in items:
        for edits in (0, 1, 2, 4):
            ends = [[rnd.choice(lexicon) for _ in range(rnd.randint(0, 25))] for _ in range(2)]
            documents.append(ends[0] + edited(rnd, item, edits if len(item) > 5 else 0) + ends[1])
    expected = {(i, j) for i, words in enumerate(documents) for j, item in enumerate(items)
                if any(similarity(words[at:at + len(item)], item) >= 0.8 for at in range(max(1, len(words) - len(item) + 1)))}
    tables = [spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{key} long, text string")
              for key, rows in (("doc_id", documents), ("item_id", items))]
    got = leaked_items(*tables).collect()
    assert len(expected) > 70 and expected <= {(r.doc_id, r.item_id) for r in got}
    for r in got:
        item, words = items[r.item_id], documents[r.doc_id]
        assert abs(similarity(words[r.start_word:r.start_word + len(item)], item) - r.similarity) < 1e-9 and r.similarity >= 0.8
