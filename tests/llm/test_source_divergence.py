"""The audit against a direct count of made-up documents, also with tiny limits that force several rounds."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from vacantia.llm import source_divergence as sd


def expected(rows: list[tuple[str | None, str | None, str | None]]) -> set[tuple]:
    rows = [tuple(x or "" for x in row) for row in rows]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text)) for *_, text in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        held = Counter(w for r, found in zip(rows, words, strict=True) if r[0] == lang for w in set(found))
        kept = {w for w, n in held.items() if n >= 3}
        uses = {r[1]: Counter() for r in rows if r[0] == lang}
        for r, found in zip(rows, words, strict=True):
            if r[0] == lang:
                uses[r[1]].update(w for w in found if w in kept)

        def share(counts: Counter, word: str, kept=kept) -> int:
            return 1 + 10**9 * (counts[word] + 1) // (sum(counts.values()) + len(kept))

        total = sum(uses.values(), Counter())
        for source, own in uses.items():
            pairs = [(-sum((share(own, w) - share(other, w)) ** 2 // share(other, w) for w in kept), name.encode(), name)
                     for name, other in uses.items() if name != source]
            terms = [(-((share(own, w) - share(total, w)) ** 2 // share(total, w)), w.encode(), w)
                     for w in own if share(own, w) > share(total, w)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, source, part, item, -less, rank) for rank, (less, _, item) in enumerate(found, 1)}
    return out


def made_up_rows() -> list[tuple]:
    rnd = random.Random(8)
    words = [f"{a}{b}" for a, b in product("aébcß漢", "dEfgXyzñ")] + [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]
    rows = [(lang, source, " ".join(rnd.choice(words) + rnd.choice(["", "1", "-x", "."]) for _ in range(rnd.randint(0, 60))))
            for lang, source in rnd.choices([*product("pq", "stuv"), (None, "s"), ("p", None)], k=150)]
    return rows + [("lone", "s", "here only"), ("lone", "t", None), ("p", "empty", ""), ("p", "s", "ad " * 50_000), *[("p", "s", "same row")] * 4]


@pytest.mark.parametrize("small", [False, True])
def test_equals_direct_count(spark, monkeypatch, small):
    if small:
        for name, value in {"ROUND_TERMS": 90, "SHARD_TERMS": 40, "_SLOTS": 100, "_GATHERED": 50, "MERGED_TASKS": 2}.items():
            monkeypatch.setattr(sd, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "'x' AS item", "1 AS value").repartition(5)
    assert {tuple(r) for r in sd.audit_sources(docs).collect()} == expected(rows)


def test_nothing_in_common(spark):
    docs = spark.createDataFrame([("p", "s", "one"), ("p", "t", "two")], "lang string, source string, text string")
    assert {tuple(r) for r in sd.audit_sources(docs).collect()} == {("p", "s", "pair", "t", 0, 1), ("p", "t", "pair", "s", 0, 1)}
    assert sd.audit_sources(docs.where("false")).count() == 0


def test_shares_of_large_counts():
    uses, total = [0, 7, 10**12, 3 * 10**14], 4 * 10**14
    assert sd.shares(np.array(uses), np.array(total)).tolist() == [1 + 10**9 * (n + 1) // total for n in uses]
