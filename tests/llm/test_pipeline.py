"""The whole corpus pipeline over a small table with rows made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from vacantia.llm.byte_pairs import Encoder, default_rank_file, read_ranks
from vacantia.llm.tables import read

#: Words that no other document holds.
CLEAN = [f"zebra{i} lamp{i} river{i}" for i in range(40)]


def test_stages_keep_clean_documents_and_decode_to_them(spark, small_dir, tmp_path):
    docs = read(spark, small_dir, "documents")
    leak = read(spark, small_dir, "benchmark").orderBy("item_id").first().text
    planted = {
        9001: " ".join(CLEAN), 9002: " ".join([*CLEAN[:-1], "other words"]), 9003: f"Seen here: {leak} That was it.",
        9004: "Write to jo@mail.example.org about the garden, the pond and the old wooden fence.", 9005: None, 9006: "",
    }
    more = spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in planted.items()], docs.schema)
    # Names that the stages use for columns of their own.
    docs.unionByName(more).selectExpr("*", "'mine' AS spans", "doc_id AS leaked_id", "'r' AS row").write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")

    tables, kept = str(tmp_path), read(spark, str(tmp_path), "documents")
    before = {r.doc_id for r in kept.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, kept = kept.columns, corpus_pipeline.written(stage(spark, kept, tables), name.replace(" ", "-"))
        assert kept.columns == columns
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        assert after <= before
        before = after
    rows = {r.doc_id: r for r in kept.collect()}
    assert {i for i in planted if i in rows} == {9001, 9004, 9005, 9006}
    assert rows[9004].text.startswith("Write to <email> about") and rows[9004].n_chars == len(rows[9004].text)
    assert all(r.spans == "mine" and r.leaked_id == i and r.row == "r" for i, r in rows.items())

    tokens = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, tables).collect()}
    coder = Encoder(read_ranks(default_rank_file()))
    assert {i: coder.decode(ids or []).decode() for i, ids in tokens.items()} == {i: r.text or "" for i, r in rows.items()}
    empty = kept.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0
