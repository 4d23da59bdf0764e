"""Near matches, heirs, usufructs, joint property and clerks' checks against plain SQL on whole and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck
from tests.conftest import data_dir
from vacantia import jobs
from vacantia.plans import leads_sql, successions
from vacantia.plans.link_checks import LINK, latest_verdicts
from vacantia.sources.readers import conform_source
from vacantia.sources.sinks import read_layer

CASES = {
    jobs.missed_death_candidates: leads_sql.MISSED_DEATH_CANDIDATES_SQL,
    jobs.heir_candidates: leads_sql.HEIR_CANDIDATES_SQL,
    jobs.ended_usufructs: leads_sql.ENDED_USUFRUCTS_SQL,
    jobs.deceased_joint_property: leads_sql.DECEASED_JOINT_PROPERTY_SQL,
    jobs.estate_inventories: leads_sql.ESTATE_INVENTORIES_SQL,
    jobs.reviewed_property_layer: leads_sql.REVIEWED_PROPERTY_LAYER_SQL,
    jobs.match_confidence_labels: leads_sql.MATCH_CONFIDENCE_LABELS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_equals_sql(spark, job, scale):
    result = job(spark, data_dir(scale))
    assert diff(result, duck(data_dir(scale)), CASES[job]) is None
    assert not result.isEmpty()


def test_precision_and_recall(spark, medium_dir):
    rows = jobs.match_confidence_precision(spark, medium_dir).orderBy("threshold_percent").collect()
    assert [r.threshold_percent for r in rows] == list(range(0, 100, 10))
    assert rows[0].kept == jobs.match_confidence_labels(spark, medium_dir).count() and rows[0].recall == 1
    for a, b in zip(rows, rows[1:]):
        assert b.kept <= a.kept and b.same_person <= a.same_person
    assert all(r.precision == (r.same_person / r.kept if r.kept else None) for r in rows)


def test_ten_rows_without_checks(spark, small_dir):
    from vacantia.plans.link_checks import match_confidence_precision
    from vacantia.sources.readers import read_table

    owners, deaths, checks = (read_table(spark, small_dir, t) for t in ("owners", "deaths", "link_checks"))
    rows = match_confidence_precision(owners, deaths, checks.where("false"), dt.date(2026, 1, 1)).collect()
    assert [(r.kept, r.same_person, r.precision, r.recall) for r in rows] == [(0, 0, None, None)] * 10


def test_latest_deciding_verdict(spark):
    """Made-up checks: ties, later undecided ones, and records with nulls."""
    def check(link, verdict, day):
        return (link, "A", None, "1920-1-1", None, None, verdict, dt.datetime(2025, 1, day))

    rows = [check("p", "S", 1), check("p", "N", 2), check("p", "U", 3), check("q", "S", 2), check("q", "N", 2), check("r", "U", 1),
            check("s", "N", 1), check("s", "S", 4), check("s", "S", 4), check("t", "s", 1)]
    checks = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LINK) + ", verdict string, checked_at timestamp")
    got = {r.id_dnupro: (r.same_person, r.day) for r in latest_verdicts(checks).withColumn("day", F.dayofmonth("checked_at")).collect()}
    assert got == {"p": (False, 2), "s": (True, 4)}


def test_joint_property_is_written(spark, small_dir, scratch):
    path = f"{scratch}/joint"
    rows = jobs.deceased_joint_property(spark, small_dir, output_path=path).count()
    assert rows == jobs.deceased_joint_property(spark, small_dir).count() == read_layer(spark, path).count()
    assert read_layer(spark, path).schema["geom"].metadata["srid"] == 2154


@pytest.mark.parametrize(("listed", "part"), [(20, 1_000), (1, 7)])
def test_heirs_of_a_common_surname(spark, monkeypatch, checkpointed, listed, part):
    """Made-up namesakes of one town, some with a second town: pairs aren't stored, and each counts all common towns."""
    monkeypatch.setattr(successions, "LISTED_COMMUNES", listed)
    monkeypatch.setattr(successions, "PART_DECEASED", part)
    people = [(f"A{i}", f"NAME{i:03}", i < 150) for i in range(300)]
    owners = conform_source(spark.createDataFrame(
        [(a, "1", "MARTIN", given, "01/02/1950") for a, given, _ in people],
        "id_dnupro string, gtoper string, dnomlp string, dprnlp string, jdatnss string"), "owners")
    deaths = conform_source(spark.createDataFrame(
        [("MARTIN", given, "1950-02-01", "2020-01-01") for _, given, dead in people if dead],
        "nom string, prenom string, date_naissance string, date_deces string"), "deaths")
    land = spark.createDataFrame([(a, "T1") for a, _, _ in people], "id_dnupro string, id_com string")
    built = spark.createDataFrame([(a, "T2") for a, _, _ in people[::3]], "id_dnupro string, id_com string")
    found = successions.heir_candidates(owners, deaths, land, built, dt.date(2026, 1, 1)).select(
        "id_dnupro", "heir_account", "shared_communes").collect()
    second = {a for a, _, _ in people[::3]}
    assert sorted(map(tuple, found)) == sorted(
        (a, b, 2 if {a, b} <= second else 1) for a, _, dead in people if dead for b, _, gone in people if not gone)
    assert checkpointed() < 20 * len(found)
