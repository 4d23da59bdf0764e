"""Credentials are found and masked as a whole."""

from __future__ import annotations

import hashlib

from vacantia.llm.personal_data import find_personal_data, masked, train


def test_whole_values_go(spark):
    """All credentials are made up for this test."""
    def made_up(i: int) -> str:
        return hashlib.sha256(str(i).encode()).hexdigest()

    usual = [(f"then password={made_up(i)[:18]} was set",) for i in range(60)] + [
        (f"on 2019-05-{i % 28 + 1}, at 12:{i % 50 + 10}:00, we paid $1,{i + 100},000 (see page12)",) for i in range(200)]
    weights = train(spark.createDataFrame(usual, "text string"))
    values = ["S3cr3t!Pa55word", "correcthorse", "correct,horse;battery", made_up(1) * 8, "x" * 70 + "1", "a!b@example.com", "hunter2"]
    texts = [f"use password={value} now" for value in values] + [f"(jo@example.org,password={values[0]} now", "on 2019-05-12, at noon"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), weights)
    got = [r[0] for r in found.orderBy("doc_id").select(masked(found["text"], found["spans"])).collect()]
    assert got == ["use <credential> now"] * len(values) + ["(<email> now", "on 2019-05-12, at noon"]
