"""Declared layouts and conforming other layouts to them."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from vacantia import jobs
from vacantia.sources.readers import conform_profile, conform_source
from vacantia.sources.schemas import SCHEMAS


def test_conform_maps_renames_and_fills_optional(spark):
    # A register extract in another layout, made up for the test.
    raw = spark.createDataFrame(
        [("DUPONT", "JEAN", "1950-02-01", "2020-03-04", "x")],
        "surname string, given string, born string, died string, extra string",
    )
    out = conform_source(raw, "deaths", {"nom": "surname", "prenom": "given", "date_naissance": "born",
                                         "date_deces": "died"})
    assert out.schema == SCHEMAS["deaths"]
    row = out.first()
    assert (row["nom"], row["date_deces"], row["sexe"], row["received_at"]) == ("DUPONT", "2020-03-04", None, None)


def test_conform_accepts_expressions_and_rejects_missing_required(spark):
    raw = spark.createDataFrame([("01", "001", "ALPHA")], "dep string, num string, name string")
    out = conform_source(raw, "communes", {"id_com": "concat(dep, num)", "texte": "name"})
    assert tuple(out.first()) == ("01001", "ALPHA")
    with pytest.raises(ValueError):
        conform_source(raw, "communes", {"texte": "name"})


def test_conform_profile_counts_converted_values(spark):
    # Register rows in another layout, made up for the test; one arrival time can't be read.
    raw = spark.createDataFrame(
        [("DUPONT", "JEAN", "1950-02-01", "2020-03-04", "2020-04-01 00:00:00"), ("DURAND", None, "1951-02-01", None, "soon")],
        "surname string, prenom string, date_naissance string, date_deces string, received_at string")
    mapping = {"nom": "surname"}
    lines = {r["column"]: tuple(r)[2:] for r in conform_profile({"deaths": raw}, {"deaths": mapping}).collect()}
    assert list(lines) == SCHEMAS["deaths"].fieldNames()
    assert lines["nom"] == (True, 2, 2, 0)
    assert lines["prenom"] == (True, 2, 1, 0)
    assert lines["received_at"] == (True, 2, 1, 1)
    assert lines["sexe"] == (False, 2, 0, 0)
    assert [r["received_at"] is None for r in conform_source(raw, "deaths", mapping).collect()] == [False, True]


def test_conform_profile_of_declared_tables(spark, small_dir, tmp_path):
    for name in set(SCHEMAS) - {"link_checks"}:
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    # A clerk's check, made up for the test; not every set of tables has some.
    check = ("A1", "DUPONT", "JEAN", "1950-02-01", "01001", "12", "same", datetime(2024, 1, 2))
    spark.createDataFrame([check], SCHEMAS["link_checks"]).write.parquet(str(tmp_path / "link_checks.parquet"))
    rows = jobs.conform_sources(spark, str(tmp_path)).collect()
    assert {r["table"] for r in rows} == set(SCHEMAS)
    assert all(r["mapped"] and r["unreadable"] == 0 for r in rows)
    owners = spark.read.parquet(f"{small_dir}/owners.parquet")
    assert {r["rows"] for r in rows if r["table"] == "owners"} == {owners.count()}
    assert [r["filled"] for r in rows if r["column"] == "jdatnss"] == [owners.where("jdatnss is not null").count()]
