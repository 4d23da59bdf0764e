"""Layer refresh merges and table sinks."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vacantia import jobs
from vacantia.sources.sinks import VersionedTable, read_layer, write_layer


def test_refresh_statuses_and_rerun(spark, small_dir, tmp_path):
    layer = str(tmp_path / "layer")
    first = jobs.lot_layer_refresh(spark, small_dir, layer_path=layer)
    plain = jobs.lot_layer_refresh(spark, small_dir)
    key = ("id_local", "klot", "status")
    assert sorted(first.select(*key).collect()) == sorted(plain.select(*key).collect())
    table = VersionedTable(spark, layer, ("id_local", "klot"))
    versions = table.versions()
    again = jobs.lot_layer_refresh(spark, small_dir, layer_path=layer)
    assert table.versions() == versions
    assert again.where(F.col("status") != "unchanged").count() == 0


def test_same_date_refresh_is_all_unchanged(spark, small_dir):
    out = jobs.parcel_layer_refresh(spark, small_dir, as_of_a=date(2026, 1, 1), as_of_b=date(2026, 1, 1))
    assert {r[0] for r in out.select("status").distinct().collect()} <= {"unchanged"}


def test_layer_round_trip_keeps_srid(spark, small_dir, tmp_path):
    df = jobs.deceased_owner_lots(spark, small_dir)
    path = str(tmp_path / "lots")
    first = write_layer(df, path)
    back = read_layer(spark, path)
    assert back.schema["geom"].metadata.get("srid") == 2154
    assert back.count() == df.count()
    second = write_layer(df.limit(1), path)
    assert second != first and read_layer(spark, path).count() == 1
    assert spark.read.parquet(first).count() == df.count()
    # A reader that knows nothing of versions gets an error, never both versions.
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)
    with open(f"{path}/_current") as current:
        assert second.endswith(current.read())


def test_versioned_table_skips_committed_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), ("k",))
    assert table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    assert not table.upsert(spark.createDataFrame([(1, "z")], "k int, v string"), 0)
    assert table.upsert(spark.createDataFrame([(1, "c")], "k int, v string"), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "c"), (2, "b")]


def files_of(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_merge_writes_only_touched_buckets(spark, tmp_path):
    path, keys = str(tmp_path / "t"), ("k",)
    table = VersionedTable(spark, path, keys, buckets=16)
    rows = {i: f"first {i}" for i in range(200)} | {None: "no key"}
    table.upsert(spark.createDataFrame([*rows.items()], "k int, v string"), 0)
    before = files_of(path)
    # Another number of buckets is asked for, but the stored one holds.
    table = VersionedTable(spark, path, keys, buckets=5)
    changes = {7: "second", 1000: "new", None: "still no key"}
    table.upsert(spark.createDataFrame([*changes.items()], "k int, v string"), 1)
    written = files_of(path) - before
    assert before <= files_of(path) and 1 <= len(written) <= 3
    assert spark.read.parquet(*written).count() < 80
    got = sorted((r.k or -1, r.v) for r in table.read().collect())
    # A null key equals no other, so its row is added.
    assert got == sorted([(-1, "no key"), *((k or -1, v) for k, v in (rows | changes).items())])
    assert sorted((r.k or -1, r.v) for r in table.read(0).collect()) == sorted((k or -1, v) for k, v in rows.items())
    with open(f"{path}/_current") as current:
        folders = [f"{path}/{line}" for line in current.read().splitlines()]
    assert spark.read.parquet(*folders).count() == len(got)
    # Nothing to merge: a version without files of its own.
    table.upsert(table.read().limit(0), 2)
    assert table.read().count() == len(got) and table.read_changed(2).count() == 0
    assert files_of(path) == before | written


def test_merge_into_tables_written_whole_or_empty(spark, tmp_path):
    def counted(old, new):
        both = new if old is None else old.unionByName(new)
        return both.groupBy("k").agg(F.sum("n").alias("n"))

    empty = spark.createDataFrame([], "k int, n long")
    some = spark.createDataFrame([(1, 1), (2, 5)], "k int, n long")
    for name, first in (("whole", some), ("empty", empty)):
        table = VersionedTable(spark, str(tmp_path / name), ("k",))
        table.commit(first, 0)
        table.merge(some, 1, counted)
        assert not table.merge(some, 1, counted)
        assert sorted(map(tuple, table.read().collect())) == ([(1, 2), (2, 10)] if first is some else [(1, 1), (2, 5)])
    table = VersionedTable(spark, str(tmp_path / "new"), ("k",))
    for version, rows in enumerate((empty, some)):
        table.merge(rows, version, counted)
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 5)]


def test_jobs_write_layers_and_quarantines(spark, small_dir, tmp_path):
    lots = jobs.deceased_owner_lots(spark, small_dir, output_path=str(tmp_path / "lots"))
    assert lots.schema["geom"].metadata.get("srid") == 2154
    dates = [r["date_deces"] for r in lots.collect()]
    assert dates == sorted(dates, key=lambda d: (d is None, d or ""))
    parcels = jobs.deceased_owner_parcels(spark, small_dir, output_path=str(tmp_path / "parcels"))
    assert parcels.count() == jobs.deceased_owner_parcels(spark, small_dir).count()
    rejects = jobs.geometry_rejects(spark, small_dir, output_path=str(tmp_path / "rejects"))
    assert rejects.count() == jobs.geometry_rejects(spark, small_dir).count()
    quarantine = jobs.deaths_quarantine(spark, small_dir, output_path=str(tmp_path / "quarantine"))
    assert set(quarantine.columns) == {"nom", "prenom", "date_naissance", "source_file", "reason"}


def test_partitioned_layer_prunes_by_department(spark, small_dir, tmp_path):
    df = jobs.deceased_owner_lots(spark, small_dir)
    path = str(tmp_path / "by_dep")
    written = write_layer(df, path, partition_by=["dep"])
    back = read_layer(spark, path)
    assert any(name.startswith("dep=") for name in os.listdir(written.replace("file:", "")))
    assert back.count() == df.count()
    one = df.select("dep").first()["dep"]
    assert back.where(F.col("dep") == one).count() == df.where(F.col("dep") == one).count()


def test_publish_layers_writes_both_layers_from_one_linkage(spark, small_dir, tmp_path):
    from collections import Counter
    out = {r["layer"]: r["rows"] for r in jobs.publish_layers(spark, small_dir, str(tmp_path)).collect()}
    lots = read_layer(spark, str(tmp_path / "deceased_owner_lots"))
    parcels = read_layer(spark, str(tmp_path / "deceased_owner_parcels"))
    assert out == {"deceased_owner_lots": lots.count(), "deceased_owner_parcels": parcels.count()}

    def rows(df):
        return Counter(tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in df.collect())

    assert rows(lots) == rows(jobs.deceased_owner_lots(spark, small_dir))
    assert rows(parcels) == rows(jobs.deceased_owner_parcels(spark, small_dir))
