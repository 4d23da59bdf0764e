"""The automaton against one regular expression per rule, and verdicts of odd addresses."""

from __future__ import annotations

import random
import re

from vacantia.llm.url_filters import Automaton, judge_urls


def as_regex(glob: str) -> re.Pattern[bytes]:
    parts = {"**": ".*", "*": "[^/]*"}
    return re.compile("".join(parts.get(x) or re.escape(x) for x in re.findall(r"\*\*|\*|.", glob)).encode(), re.DOTALL)


def test_automaton_equals_regular_expressions():
    rnd = random.Random(3)
    globs = ["", "*", "**", *("".join(rnd.choice(["a", "b", "/", ".", "*", "**", "é"]) for _ in range(rnd.randint(1, 9))) for _ in range(150))]
    machine, patterns = Automaton(globs), [as_regex(g) for g in globs]
    assert len(machine.ends) == len(globs) and machine.ends[-1].bit_length() > 256
    for _ in range(1500):
        text = "".join(rnd.choice("aab/.é") for _ in range(rnd.randint(0, 9))).encode()
        assert machine.matching(text) == [i for i, p in enumerate(patterns) if p.fullmatch(text)], text


def test_verdicts(spark):
    expected = {
        "https://EXAMPLE.net/en/1?x#y": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.b.example.net/de/": ("a.b.example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.example.com/de/1": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "http://x.org/FR/": ("x.org", "/FR/", None, "allow"),
        "http://x.org/fr/a://b.net/": ("x.org", "/fr/a://b.net/", "org/fr/", "allow"),
        "http://m.best-pills.example.com/en/": ("m.best-pills.example.com", "/en/", None, "block"),
        "http://x.com/a/photo.jpg?size=2": ("x.com", "/a/photo.jpg", None, "block"),
        "http://x.com/y.net/": ("x.com", "/y.net/", None, "allow"),
        "net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "line\nbreak://x.net/\n": ("x.net", "/\n", "net/", "block"),
        "http://x.com/" + "a" * 200_000: ("x.com", "/" + "a" * 200_000, None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(expected), (0, next(iter(expected))), (None, None)], "page_id long, url string").selectExpr(
        "*", "'x' AS host", "'y' AS rule", "1 AS verdict")
    got = judge_urls(pages).collect()
    assert len(got) == len(expected) + 2
    for row in got:
        url = list(expected)[row.page_id] if row.page_id is not None else None
        assert (row.host, row.path, row.rule, row.verdict) == expected[url]
    assert judge_urls(pages.where("false")).count() == 0
