"""Column expressions: dates, names, labels and geometry."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from vacantia.functions import dates, geometry, labels, names


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text, expected", [
    ("1/2/1950", date(1950, 2, 1)),
    ("01/02/1950 ", date(1950, 2, 1)),
    (" 01/02/1950", date(1950, 2, 1)),
    ("31/02/1950", None),
    ("00/00/1950", None),
    ("01/02/50", None),
    ("", None),
    ("01/02/19500", None),
    (None, None),
])
def test_parse_dmy(spark, text, expected):
    assert one(spark, dates.parse_dmy("v"), text) == expected


@pytest.mark.parametrize("text, expected", [
    ("1950-2-1", date(1950, 2, 1)),
    ("0--", None),
    ("1950-00-00", None),
    ("19500201", None),
    ("1950-02-30", None),
])
def test_parse_iso(spark, text, expected):
    assert one(spark, dates.parse_iso("v"), text) == expected


@pytest.mark.parametrize("text, parser, expected", [
    ("00/00/1930", dates.parse_dmy, date(1930, 1, 1)),
    ("0/5/1930", dates.parse_dmy, date(1930, 5, 1)),
    ("1930-00-00", dates.parse_iso, date(1930, 1, 1)),
    ("1930-05-00", dates.parse_iso, date(1930, 5, 1)),
    ("31/02/1930", dates.parse_dmy, None),
    ("00/00/30", dates.parse_dmy, None),
])
def test_zero_parts_first(spark, text, parser, expected):
    assert one(spark, parser("v", zero_parts="first"), text) == expected


def test_completed_years_and_cutoffs(spark):
    df = spark.createDataFrame([(date(2020, 2, 29),), (date(1920, 1, 1),)], "b date")
    ages = [r[0] for r in df.select(dates.completed_years("b", date(2023, 2, 28))).collect()]
    assert ages == [2, 103]
    assert spark.range(1).select(dates.years_before(date(2024, 2, 29), 3)).first()[0] == date(2021, 2, 28)


@pytest.mark.parametrize("register, owner, expected", [
    ("MARTIN-DUVAL", "MARTIN", True),
    ("JEANNE", "JEAN", True),
    ("JEAN", "JEANNE", False),
    ("DUMAS", "D_MAS", True),
    ("DUPONT", "D%T", True),
    ("AB", "A\\B", False),
    ("A\\B", "A\\B", True),
    ("ANY", "", True),
    (None, "", None),
    ("ANY", None, None),
])
def test_name_contains(spark, register, owner, expected):
    df = spark.createDataFrame([(register, owner)], "r string, o string")
    assert df.select(names.name_contains("r", "o")).first()[0] == expected


def test_normalise_strips_all_space_kinds_only(spark):
    assert one(spark, names.normalise("v"), "  dupont　") == "DUPONT"
    assert one(spark, names.normalise("v"), "\tdupont") == "\tDUPONT"


def test_fold_and_grams(spark):
    assert one(spark, names.fold_diacritics(names.normalise("v")), "Lefèvre Hélène Ç") == "LEFEVRE HELENE C"
    assert sorted(one(spark, names.distinct_grams("v"), "ABAB")) == ["ABA", "BAB"]
    assert one(spark, names.distinct_grams("v"), "AB") == []
    assert one(spark, names.blocking_gram("v"), "D_MAS") == "MAS"
    assert one(spark, names.blocking_gram("v"), "D_M%") is None
    assert one(spark, names.blocking_gram("v"), "M_RTIN") == "RTI"


def test_address_and_labels(spark):
    df = spark.createDataFrame([("0007", None, "RUE BASSE", "0100", "0000", "0A")],
                               "n string, s string, st string, p string, z string, sec string")
    row = df.select(labels.street_address("n", "s", "st").alias("a"),
                    labels.strip_leading_zeros("p").alias("p"), labels.strip_leading_zeros("z").alias("z"),
                    labels.search_label("sec", "z", F.lit("ALPHA")).alias("r")).first()
    assert (row["a"], row["p"], row["z"], row["r"]) == ("0007  RUE BASSE", "100", "", "A  ALPHA")


def test_multipolygon_promotion(spark):
    from tests.golden import MULTI_BE, MULTI_LE, POLY_BE, POLY_LE
    df = spark.createDataFrame([(POLY_LE,), (POLY_BE,), (MULTI_LE,), (None,)], "g binary")
    out = [r[0] for r in df.select(geometry.require_multipolygon("g")).collect()]
    assert [bytes(x) if x is not None else None for x in out] == [MULTI_LE, MULTI_BE, MULTI_LE, None]


@pytest.mark.parametrize("bad", [
    bytes.fromhex("0101000000000000000000F03F000000000000F03F"),   # a point, made up for the test
    bytes.fromhex("01EB030000") + b"\x00" * 8,                       # a 3D polygon header
    bytes.fromhex("01030000206A080000") + b"\x00" * 8,               # EWKB with an SRID
])
def test_require_multipolygon_rejects(spark, bad):
    df = spark.createDataFrame([(bad,)], "g binary")
    with pytest.raises(Exception):
        df.select(geometry.require_multipolygon("g")).collect()
    assert df.select(geometry.wkb_kind("g")).first()[0] == "other"
