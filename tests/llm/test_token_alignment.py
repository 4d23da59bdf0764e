"""Alignments against a plain walk over both token sequences."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from vacantia.llm.token_alignment import FIRST_FILE, SECOND_FILE, Pair, align_texts, common_ends

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in (FIRST_FILE, SECOND_FILE)]
#: Made-up texts: mixed scripts, special tokens as plain text, runs, and the piece vocabulary's own sign for a space.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "<|endoftext|> and <s> </s> <0x41>", "Ünï — 漢字 ∀x 🎉\x00\x01", "\n\n\t x", "a" * 30_000,
    "sign▁inside", "The same words again. The same words again.", "The same words again. The same words again.", "naïve façade ½ ﬁ é",
]


@pytest.fixture(scope="module")
def pair():
    with open(FILES[0], encoding="utf-8") as one, open(FILES[1], "rb") as other:
        return Pair(one.read(), other.read())


def walked(pair: Pair, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Token numbers, groups and links, by adding tokens to the shorter side until both end together."""
    a = pair.first.encode(" " + (text or ""), add_special_tokens=False).ids
    b = pair.second.encode(text or "")
    raw = (" " + (text or "")).encode()
    if not text or not raw == b"".join(pair.bytes_a[i] for i in a) == b"".join(pair.bytes_b[i] for i in b):
        return 0, 0, [], []
    groups, links, left, right, ahead = [], [], [], [], 0
    first, second = iter(a), iter(b)
    for _ in range(len(a) + len(b)):
        if ahead <= 0 and len(left) <= len(right) or ahead < 0:
            left.append(next(first))
            ahead += len(pair.bytes_a[left[-1]])
        else:
            right.append(next(second))
            ahead -= len(pair.bytes_b[right[-1]])
        if ahead == 0:
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            links.append((left[-1], right[-1]))
            left, right = [], []
    return len(a), len(b), groups, links


def test_common_ends_of_random_sequences():
    rnd = random.Random(4)
    for _ in range(300):
        a, b = (np.array(sorted(rnd.sample(range(60), rnd.randint(1, 40)))) for _ in range(2))
        got = common_ends(a, b, np.array([0]), np.array([len(a)]))
        assert got.tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def test_equals_plain_walk(spark, pair):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "a")], "doc_id long, text string").selectExpr("*", "'x' AS links", "1 AS n_a")
    walks = {i: walked(pair, text) for i, text in enumerate(TEXTS)} | {None: walked(pair, "a")}
    counts = Counter(link for *_, links in walks.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = align_texts(docs, *FILES).collect()
    assert len(rows) == len(walks)
    for row in rows:
        n_a, n_b, groups, links = walks[row.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups_sha256) == (n_a, n_b, len(groups), len(links), digest)
        assert (row.n_best, row.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    assert sum(not w[0] for w in walks.values()) == 3
    assert align_texts(docs.where("false"), *FILES).count() == 0
    assert [r.n_a for r in align_texts(docs.where("text = ''"), *FILES).collect()] == [0]
