"""Whole licences are recognised in any layout."""

from __future__ import annotations

import re
import textwrap

import pytest

from vacantia.llm.licence_texts import LICENCES
from vacantia.llm.licences import known_digests, scan_licences

WHOLE = [(name, text) for name, text in LICENCES if "\n" in text]
TITLES = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "0BSD": "BSD Zero Clause License",
          "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}
NOTICE = re.compile(r"(?mi)(^ *Copyright (?:\(C\)|\[yyyy\]).*$|\n\s*\n)")


def laid_out(text: str, width: int) -> str:
    """The text with its paragraphs filled to ``width``; copyright lines keep a line of their own."""
    return "\n".join(part if NOTICE.fullmatch(part) else textwrap.fill(" ".join(part.split()), width) for part in NOTICE.split(text))


@pytest.fixture(scope="module")
def known(spark):
    return known_digests(spark.createDataFrame(LICENCES, "licence string, text string"))


def scanned(spark, known, texts: list[str]) -> list[str | None]:
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known).collect()
    return [r.text_licence for r in sorted(rows, key=lambda r: r.doc_id)]


def test_layouts(spark, known):
    """The holder is made up."""
    cases = [(name, width, f"{TITLES.get(name, '')}\n\nCopyright (c) 2020 Jo Doe\n\n{laid_out(text, width)}\n")
             for name, text in WHOLE for width in (40, 66, 72, 78, 79, 80, 100, 10_000)]
    got = scanned(spark, known, [text for *_, text in cases])
    assert [(name, width, found) for (name, width, _), found in zip(cases, got, strict=True) if found != name] == []


def test_wording_counts(spark, known):
    mit = dict(reversed(WHOLE))["MIT"]
    assert scanned(spark, known, [mit.replace("free of charge", "for a fee"), mit + "\nCopyright holders may object.", "MIT License"]) == [None] * 3


def test_common_licences_are_known():
    assert {name for name, _ in WHOLE} >= {
        "MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only",
        "LGPL-3.0-only", "MPL-2.0"}
