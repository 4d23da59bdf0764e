"""Linkage properties on the shipped tables: blocking methods, repeats, order."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vacantia import DEFAULT_AS_OF
from vacantia.operators.linkage import FLAGS, death_links, death_summary
from vacantia.operators.owners import sole_owners
from vacantia.sources.readers import read_table
from tests.conftest import data_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tabs(spark, request):
    d = data_dir(request.param)
    return read_table(spark, d, "owners"), read_table(spark, d, "deaths")


def test_blocking_methods_agree(tabs):
    owners, deaths = tabs
    sole = sole_owners(owners, DEFAULT_AS_OF)
    birth = rows(death_links(sole, deaths, method="birth"))
    assert rows(death_links(sole, deaths, method="gram")) == birth
    assert rows(death_links(sole, deaths, method="auto")) == birth


def test_hot_dates_take_the_trigram_path(tabs):
    owners, deaths = tabs
    sole = sole_owners(owners, DEFAULT_AS_OF)
    from vacantia.operators import linkage
    expected = rows(death_links(sole, deaths, method="birth"))
    for split_given in (False, True):
        forced = linkage.join_keys(
            linkage.owner_keys(sole, ("id_dnupro", "age")), linkage.death_keys(deaths, linkage.DEATH_RECORD),
            method="auto", hot_pairs=0, split_given=split_given,
        )
        assert rows(forced.select(*linkage.LINK_COLUMNS)) == expected


def test_register_rows_go_only_to_trigrams_in_use(spark):
    """Made-up names: a long surname has many trigrams, but owners of its birth date look up one; nobody is born on the other date."""
    from vacantia.operators import linkage
    owners = spark.createDataFrame([("A", "MARTIN", "JEAN", "01/02/1950"), ("B", "DURAND", "JEAN", "01/02/1950")],
                                   "id_dnupro string, dnomlp string, dprnlp string, jdatnss string")
    deaths = spark.createDataFrame([("SAINT-MARTIN-DE-LA-TOUR", "JEAN", "1950-02-01"), ("MARTIN", "JEAN", "1951-02-01")],
                                   "nom string, prenom string, date_naissance string")
    sides = linkage.owner_keys(owners, ("id_dnupro",)), linkage.death_keys(deaths, ("nom",))
    _, filed = linkage._trigram_level(*sides)
    assert [(r.nom, r._d_key) for r in filed.collect()] == [("SAINT-MARTIN-DE-LA-TOUR", "MAR")]
    assert [r.id_dnupro for r in linkage.join_keys(*sides, method="gram").collect()] == ["A"]


def test_repeated_register_rows_change_no_summary(tabs):
    owners, deaths = tabs
    sole = sole_owners(owners, DEFAULT_AS_OF)
    once = rows(death_summary(sole, deaths, DEFAULT_AS_OF))
    twice = rows(death_summary(sole, deaths.unionByName(deaths), DEFAULT_AS_OF))
    assert once == twice


def test_repeated_owner_row_removes_account(spark, tabs):
    owners, deaths = tabs
    summary = death_summary(sole_owners(owners, DEFAULT_AS_OF), deaths, DEFAULT_AS_OF)
    victim = summary.orderBy("id_dnupro").first()["id_dnupro"]
    doubled = owners.unionByName(owners.where(F.col("id_dnupro") == victim))
    after = death_summary(sole_owners(doubled, DEFAULT_AS_OF), deaths, DEFAULT_AS_OF)
    assert after.where(F.col("id_dnupro") == victim).count() == 0


def test_partitioning_changes_nothing(tabs):
    owners, deaths = tabs
    base = rows(death_summary(sole_owners(owners, DEFAULT_AS_OF), deaths, DEFAULT_AS_OF))
    shuffled = death_summary(
        sole_owners(owners.repartition(7), DEFAULT_AS_OF), deaths.repartition(3).orderBy(F.rand(1)), DEFAULT_AS_OF
    )
    assert rows(shuffled) == base


def test_thirty_year_flag_implies_ten_year_flag(tabs):
    owners, deaths = tabs
    summary = death_summary(sole_owners(owners, DEFAULT_AS_OF), deaths, DEFAULT_AS_OF)
    assert summary.where(F.col("deces_tres_ancien") & ~F.coalesce(F.col("deces_ancien"), F.lit(False))).count() == 0
    assert set(FLAGS) <= set(summary.columns)


def test_a_third_of_rows_on_one_birth_date(spark, small_dir):
    """One birth date holding a third of both registers is found hot and split, pairs unchanged."""
    from vacantia.functions.dates import parse_dmy, parse_iso
    from vacantia.operators import linkage

    owners, deaths = read_table(spark, small_dir, "owners"), read_table(spark, small_dir, "deaths")
    # Every third row with a parseable birth date is moved onto 1950-06-15.
    owners = owners.withColumn(
        "jdatnss", F.when(parse_dmy("jdatnss").isNotNull() & (F.abs(F.hash("id_dnupro", "dnulp")) % 3 == 0),
                          F.lit("15/06/1950")).otherwise(F.col("jdatnss")))
    deaths = deaths.withColumn(
        "date_naissance", F.when(parse_iso("date_naissance").isNotNull() & (F.abs(F.hash("nom", "num_acte")) % 3 == 0),
                                 F.lit("1950-06-15")).otherwise(F.col("date_naissance")))
    sole = sole_owners(owners, DEFAULT_AS_OF)
    o = linkage.owner_keys(sole, ("id_dnupro", "age"))
    d = linkage.death_keys(deaths, linkage.DEATH_RECORD)
    hot = [r[0] for r in linkage.hot_birth_dates(o, d, 1_000).collect()]
    assert [str(x) for x in hot] == ["1950-06-15"]
    auto = linkage.join_keys(o, d, method="auto", hot_pairs=1_000).select(*linkage.LINK_COLUMNS)
    assert rows(auto) == rows(death_links(sole, deaths, method="birth"))


def test_one_surname_on_one_day_is_several_tasks(spark):
    """Made-up people who all share a birth date and a surname."""
    from vacantia.operators import linkage
    people = spark.range(300)
    owners = people.selectExpr("string(id) AS id_dnupro", "'MARTIN' AS dnomlp", "concat('P', id % 40) AS dprnlp", "'01/01/1920' AS jdatnss")
    deaths = people.selectExpr("'MARTIN' AS nom", "concat('P', id % 40) AS prenom", "'1920-01-01' AS date_naissance", "string(id) AS date_deces")
    o, d = linkage.owner_keys(owners, ("id_dnupro",)), linkage.death_keys(deaths, ("date_deces",))
    columns = ("id_dnupro", "date_deces")
    expected = rows(linkage.join_keys(o, d, method="birth").select(*columns))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = {}
        for part_rows in (1_000, 60):
            linked = linkage.join_keys(o, d, hot_pairs=1_000, part_rows=part_rows).select(*columns, F.spark_partition_id().alias("task")).collect()
            assert Counter(tuple(r)[:2] for r in linked) == expected
            tasks[part_rows] = len({r.task for r in linked})
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks[1_000] == 1 and tasks[60] >= 4
