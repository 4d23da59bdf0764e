"""Import of fixed-width register files; all persons are made up."""

from __future__ import annotations

from vacantia.sources.register_text import FIELDS, LINE_LENGTH, import_register
from vacantia.sources.sinks import read_layer


def line(*values: str) -> str:
    return "".join(value.ljust(width) for value, width in zip(values, FIELDS.values(), strict=True))


def test_lines_become_rows_and_others_are_set_aside(spark, scratch, tmp_path):
    good = [
        line("ÉTÉ D'OR*ANNE MARIE/", "2", "19300000", "01004", "AMBÉRIEU", "", "20210307", "75101", "12"),
        line("ALONE", "1", "00000000", "", "", "ITALIE", "00000000", "", ""),
        line("N" * 79 + "*", "1", "19300102", "99", "", "", "x", "", ""),
        line("*/", "", "", "", "", "", "", "", ""),
    ]
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "deces-2021-m03.txt").write_text("\n".join([*good, good[0], good[0] + " ", "short", ""]) + "\n", encoding="utf-8")
    (folder / "deces 2021+é%.txt").write_text(good[1] + "\r\n", encoding="utf-8")
    rows = sorted(map(tuple, import_register(spark, str(folder), f"{scratch}/bad").collect()), key=str)
    first = ("ÉTÉ D'OR", "ANNE MARIE", "2", "1930-00-00", "01004", "AMBÉRIEU", None, "2021-03-07", "75101", "12", "deces-2021-m03.txt")
    alone = ("ALONE", None, "1", "0--", None, None, "ITALIE", None, None, None)
    assert rows == sorted([
        first, first, (*alone, "deces-2021-m03.txt"), (*alone, "deces 2021+é%.txt"),
        ("N" * 79, None, "1", "1930-01-02", "99", None, None, None, None, None, "deces-2021-m03.txt"),
        (None, None, None, "0--", *[None] * 6, "deces-2021-m03.txt")], key=str)
    bad = read_layer(spark, f"{scratch}/bad").collect()
    assert sorted(len(r.value) for r in bad) == [0, 5, LINE_LENGTH + 1] and {r.source_file for r in bad} == {"deces-2021-m03.txt"}
