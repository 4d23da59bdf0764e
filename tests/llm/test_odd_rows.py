"""Every operator on small made-up tables: nulls, blanks, long and repeated texts, clashing columns, no rows."""

from __future__ import annotations

import zlib

import pytest

from vacantia.llm.components import connected_components
from vacantia.llm.contamination import leaked_items, without_items
from vacantia.llm.embedding_links import link_embeddings
from vacantia.llm.jaccard_join import near_copies, without_near_copies
from vacantia.llm.labelled import fold
from vacantia.llm.language_model import score_texts
from vacantia.llm.licence_texts import LICENCES
from vacantia.llm.licences import known_digests, scan_licences
from vacantia.llm.personal_data import find_personal_data, masked
from vacantia.llm.quality import fit, quality_scores, term_weights
from vacantia.llm.sharding import write_shards
from vacantia.llm.toxicity import ToxicityModel

WORDS = [f"w{i}" for i in range(60)]
ROWS = [
    (1, " ".join(WORDS)), (2, " ".join(WORDS)), (2, " ".join(WORDS)), (3, " ".join([*WORDS, "more"])),
    (4, "Mail me at jo@mail.example.org, +1 (202) 555-0143."), (5, None), (6, ""), (7, " \t\n"), (8, "one two"),
    (9, "x" * 200_000), (None, "one two"), (10, "Released under the  MIT licence!"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Names that operators use for columns of their own are taken here."""
    return spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr(
        "*", "'a' AS node", "'b' AS spans", "1 AS shard", "0.5D AS score", "'c' AS features")


def test_near_copies(docs):
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_copies(docs).collect())
    assert got == [(0, 1, 8), (1, 56, 1), (2, 56, 1), (2, 56, 1), (3, 57, 1), (4, 3, 4), (5, 0, 5), (6, 0, 6),
                   (7, 0, 7), (8, 1, 8), (9, 1, 9), (10, 1, 10)]
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5, 6, 7, 8, 9, 10]
    assert near_copies(docs.where("false")).count() == 0


def test_language_model(docs):
    rows = score_texts(docs).collect()
    assert len(rows) == len(ROWS)
    assert {r.held_out for r in rows if r.doc_id == 1} == {zlib.crc32(b"1") % 7 == 2}
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (5, 6, 7)} == {1}
    assert score_texts(docs.where("false")).count() == 0


def test_personal_data(docs):
    found = find_personal_data(docs)
    row = found.where("doc_id = 4").select("spans", masked(found["text"], found["spans"]).alias("masked")).first()
    assert [s.kind for s in row.spans] == ["email", "phone"]
    assert row.masked == "Mail me at <email>, <phone>."
    assert found.where("doc_id != 4 AND size(spans) > 0").count() == 0
    assert find_personal_data(docs.where("false")).count() == 0


def test_shards(docs, tmp_path):
    got = write_shards(docs, str(tmp_path / "a"), shards=3, bucket_bytes=1000).collect()
    assert sorted((r.record.doc_id or 0, r.record.text or "") for r in got) == sorted((i or 0, t or "") for i, t in ROWS)
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert write_shards(docs.where("false"), str(tmp_path / "b")).count() == 0


def test_licences(spark, docs):
    known = known_digests(spark.createDataFrame(LICENCES, "licence string, text string"))
    got = {r.doc_id: (r.text_licence, r.licences) for r in scan_licences(docs, known).collect()}
    assert got[10] == ("MIT", ["MIT"])
    assert all(v == (None, []) for k, v in got.items() if k != 10)


def test_leaked_items(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[10:40]).upper()), (2, None), (3, "not in any text at all")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word) for r in leaked_items(docs, items).collect()}
    assert got == {(1, 1, 10), (2, 1, 10), (3, 1, 10)}
    assert leaked_items(docs, items.where("false")).count() == 0


def test_only_texts_with_items_go(spark):
    """Rows without an id, or with one that repeats, stand for themselves."""
    held, clean = " ".join(WORDS), "nothing of the kind is said here"
    docs = spark.createDataFrame([(None, held), (None, clean), (1, held), (1, clean), (2, None), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(WORDS[10:40]))], "item_id long, text string")
    left = without_items(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, ""), (0, clean), (1, clean), (2, "")]


def test_embeddings(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.05], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1),
            (7, [0.0, 0.0], 1), (8, [float("nan"), 1.0], 1), (9, [0.0, 1.0], 1), (9, [0.0, 1.0], 1), (10, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r) for r in link_embeddings(vectors).collect())
    assert got == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *[(i, 0, i, True) for i in (4, 5, 6, 7, 8)],
                   (9, 1, 9, True), (9, 1, 9, True), (10, 0, 10, True)]
    assert link_embeddings(vectors.where("false")).count() == 0


def test_classifiers(spark, docs):
    """Labels and words are invented: texts with 'zork' are the bad ones."""
    rows = spark.createDataFrame([(i, f"a text {i} " + ("you zork" if i % 3 == 0 else "is fine"), float(i % 3 == 0)) for i in range(120)],
                                 "doc_id long, text string, label double")
    for model in (ToxicityModel(rows), ToxicityModel(rows.where("false"))):
        scores = {r.doc_id: r.score for r in model.score(docs).collect()}
        assert all(0 <= x <= 1 for x in scores.values())
        assert model.harmless(docs).columns == docs.columns
    weights = term_weights(docs)
    for sample in (rows, rows.where("false")):
        assert all(0 <= r.score <= 1 for r in quality_scores(docs, fit(sample, weights)).collect())


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)], "a long, b long")
    got = dict(connected_components(links).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_fold_matches_checksum(docs):
    got = {r[0]: r[1] for r in docs.select("doc_id", fold(docs["doc_id"], 7)).collect()}
    assert all(v == (zlib.crc32(str(k).encode()) % 7 if k else 0) for k, v in got.items())
