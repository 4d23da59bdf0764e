"""The register fed by delivery files equals the one built at once; all rows are made up for the test."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from vacantia.plans.register import latest_versions
from vacantia.sources.readers import read_table
from vacantia.streaming.deliveries import death_register_stream


def test_split_delivery_ties_and_repeated_files(spark, small_dir, tmp_path):
    deaths = read_table(spark, small_dir, "deaths")
    one = deaths.where("sexe is not null").limit(1).withColumn("source_file", F.lit("d1"))
    other = one.withColumn("num_acte", F.lit("another"))
    tied = one.withColumn("sexe", F.lit("9"))
    landing, table, first = str(tmp_path / "in-*"), str(tmp_path / "out"), tmp_path / "in-1"
    for part in (one, other, tied, one):
        part.coalesce(1).write.mode("append").parquet(str(first))
        got = death_register_stream(spark, landing, table, str(tmp_path / "check"))
    expected = sorted(map(str, latest_versions(one.union(other).union(tied).union(one)).collect()))
    columns = latest_versions(one).columns
    assert sorted(map(str, got.select(*columns).collect())) == expected
    assert sorted(r.deliveries for r in got.collect()) == [1, 3]
    # The same files once more, from other folders, in one batch and in the next.
    for again in ("in-2", "in-3"):
        shutil.copytree(first, tmp_path / again)
    got = death_register_stream(spark, landing, table, str(tmp_path / "check"), files_per_batch=5)
    assert sorted(map(str, got.select(*columns).collect())) == expected


def test_equal_files_of_one_batch_both_count(spark, small_dir, tmp_path):
    one = read_table(spark, small_dir, "deaths").limit(1)
    for _ in range(2):
        one.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    got = death_register_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "check"), files_per_batch=9)
    assert [r.deliveries for r in got.collect()] == [2]
