"""Near copies against a comparison of all pairs, with blocks so small that groups spread over many."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vacantia.llm import jaccard_join
from vacantia.llm.jaccard_join import near_copies


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def made_up_texts() -> list[str | None]:
    """Groups of edited copies at all distances around the threshold, unrelated texts with common passages, and odd ones."""
    rnd = random.Random(11)

    def words(n):
        return [f"w{rnd.randrange(4000)}" for _ in range(n)]

    passages, out = [words(40) for _ in range(3)], [None, "", " \n", "one two", "One TWO", "x"]
    for edits in (0, 1, 2, 3, 4, 6):
        origin = words(rnd.choice([60, 150, 400]))
        for _ in range(25):
            copy = list(origin)
            for _ in range(rnd.randint(0, edits * max(1, len(origin) // 100))):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(4000)}"
            out.append(" ".join(copy))
    out += [" ".join(words(30) + rnd.choice(passages) + words(rnd.randint(0, 60))) for _ in range(60)]
    return out


@pytest.mark.parametrize(("block", "n", "percent"), [(512, 5, 80), (8, 4, 85), (3, 5, 80)])
def test_equals_all_pairs(spark, monkeypatch, block, n, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = made_up_texts()
    sets, root = [shingles(t, n) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, n, percent).collect()}
    assert got == {i: (len(s), top(i)) for i, s in enumerate(sets)}
    assert len({top(i) for i in range(len(texts))}) not in (1, len(texts))


def test_large_group_sends_few_texts(spark, monkeypatch):
    """Rows with texts grow with a group of near copies, not with its square."""
    rnd = random.Random(2)
    origin, rows = [f"w{i}" for i in range(120)], []
    for i in range(1500):
        copy = list(origin)
        copy[rnd.randrange(120)] = f"v{i}"
        rows.append((i, " ".join(copy)))
    sent = []
    real = jaccard_join.written

    def counted(df, name):
        out = real(df, name)
        if name in ("texts", "candidates"):
            sent.append(out.count())
        return out

    monkeypatch.setattr(jaccard_join, "written", counted)
    monkeypatch.setattr(jaccard_join, "BLOCK", 100)
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).select("component_id").distinct().collect()
    assert [r.component_id for r in got] == [0]
    assert sum(sent) < 5 * len(rows)


def test_runs_of_frequent_words_bring_no_unrelated_texts_together(spark, monkeypatch):
    """Unrelated texts share such runs by chance, and the more so the larger the table is."""
    rnd = random.Random(5)
    frequent, rows = [f"f{i}" for i in range(12)], []
    for i in range(1500):
        rows.append((i, " ".join(rnd.choice(frequent) if rnd.random() < 0.7 else f"w{rnd.randrange(3000)}" for _ in range(200))))
    rows += [(2000 + i, text + " end") for i, text in rows[:20]]
    met = []
    real = jaccard_join.written

    def counted(df, name):
        out = real(df, name)
        if name == "sets":
            met.append(out.count())
        return out

    monkeypatch.setattr(jaccard_join, "written", counted)
    got = {r.doc_id: r.component_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == {i: i % 2000 for i, _ in rows}
    assert 40 <= met[0] < 150


def test_texts_that_share_a_run_or_two_are_left_out_early(spark, monkeypatch):
    """The larger the table is, the more texts have a run of words in common with some unrelated one."""
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        words = [f"u{i}x{j}" for j in range(200)]
        for at in range(0, 200, 40):
            run = rnd.randrange(600)
            words[at:at + 4] = [f"r{run}x{j}" for j in range(4)]
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, text + " end") for i, text in rows[:20]]
    met = []
    real = jaccard_join.written

    def counted(df, name):
        out = real(df, name)
        if name == "sets":
            met.append(out.count())
        return out

    monkeypatch.setattr(jaccard_join, "written", counted)
    got = {r.doc_id: r.component_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == {i: i % 1000 for i, _ in rows}
    assert 40 <= met[0] < 80


def test_long_texts_that_share_some_runs_are_left_out_early(spark, monkeypatch):
    """Long texts have many first tokens, and so more of them in common with unrelated texts."""
    rnd, rows = random.Random(4), []
    for i in range(80):
        words = [f"u{i}x{j}" for j in range(1500)]
        for run, at in enumerate(rnd.sample(range(0, 1500, 5), 50)):
            words[at:at + 4] = [f"r{i % 40}x{run}x{j}" for j in range(4)]
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, text + " end") for i, text in rows[:10]]
    met = []
    real = jaccard_join.written

    def counted(df, name):
        out = real(df, name)
        if name == "sets":
            met.append(out.count())
        return out

    monkeypatch.setattr(jaccard_join, "written", counted)
    got = {r.doc_id: r.component_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == {i: i % 1000 for i, _ in rows}
    assert 20 <= met[0] < 40


@pytest.mark.parametrize("percent", [80, 85, 97])
@pytest.mark.parametrize("size", [1, 4, 30, 500, 4000])
def test_similar_sets_share_first_tokens(size, percent):
    """Also where the smaller set lacks just those tokens of the larger one that come first."""
    tokens = np.sort(np.random.default_rng(size).integers(0, 2**63, size, np.uint64))
    lost = jaccard_join.ordered_prefix(tokens, np.zeros(size, np.uint64), max(1, size - -(-percent * size // 100)), 0)
    part = np.setdiff1d(tokens, lost) if size - len(lost) >= percent * size / 100 else tokens
    first = [jaccard_join.ordered_prefix(x, np.zeros(len(x), np.uint64), jaccard_join.first_length(len(x), percent), 0) for x in (tokens, part)]
    assert len(np.intersect1d(*first)) >= min(len(part), jaccard_join.shared_length(len(part), percent))


def test_only_sketches_of_candidates_are_shuffled(spark, monkeypatch):
    """Large tables are never broadcast by their size alone, which stands here for a large table."""
    plans, real = {}, jaccard_join.written

    def planned(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return real(df, name)

    monkeypatch.setattr(jaccard_join, "written", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_copies(spark.createDataFrame([*enumerate(made_up_texts())], "doc_id long, text string"), 4, 85).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans["sets"].index("hashpartitioning") < plans["sets"].index("LeftSemi")
    assert plans["candidates"].count("hashpartitioning") == 1
