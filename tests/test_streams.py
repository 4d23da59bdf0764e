"""Delivery streams: restart, replay and equality with the batch reports."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from vacantia import DEFAULT_AS_OF
from vacantia.operators.linkage import death_summary, link_owners_to_deaths, plausible_age
from vacantia.operators.owners import sole_owners
from vacantia.plans.register import delivery_summary, latest_versions
from vacantia.sources.readers import read_table
from vacantia.sources.sinks import VersionedTable
from vacantia.streaming import deliveries as st
from tests.conftest import data_dir


def rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in df.collect())


def land(source: str, target: str, names: list[str]) -> None:
    """Copy delivery files into the landing folder, in the given order."""
    os.makedirs(target, exist_ok=True)
    for i, name in enumerate(names):
        dst = os.path.join(target, os.path.basename(name))
        shutil.copyfile(os.path.join(source, name), dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """The small register split into one file per delivery, in arrival order."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "deaths.parquet"))
    folder = str(tmp_path_factory.mktemp("deliveries"))
    frame = table.select(["source_file", "received_at"]).to_pandas()
    order = frame.groupby("source_file")["received_at"].min().sort_values().index
    names = []
    for i, source_file in enumerate(order):
        part = table.filter(pc.equal(table["source_file"], source_file))
        name = f"{i:05d}-{source_file}.parquet"
        pq.write_table(part, os.path.join(folder, name))
        names.append(name)
    return folder, names


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("sf0.001")
    return {n: read_table(spark, d, n) for n in ("owners", "deaths", "lots", "premises", "parcels", "communes")}


def test_summary_stream_resumes_after_stop(spark, tables, deliveries, tmp_path):
    folder, names = deliveries
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    half = len(names) // 2
    land(folder, landing, names[:half])
    st.death_summary_stream(spark, tables["owners"], landing, table, ckpt, DEFAULT_AS_OF, files_per_batch=40)
    land(folder, landing, names[half:])
    out = st.death_summary_stream(spark, tables["owners"], landing, table, ckpt, DEFAULT_AS_OF, files_per_batch=30)
    expected = death_summary(sole_owners(tables["owners"], DEFAULT_AS_OF), tables["deaths"], DEFAULT_AS_OF)
    assert rows(out) == rows(expected)
    again = st.death_summary_stream(spark, tables["owners"], landing, table, ckpt, DEFAULT_AS_OF)
    assert rows(again) == rows(expected)


def test_delivery_stream_equals_batch(spark, tables, deliveries, tmp_path):
    folder, names = deliveries
    landing = str(tmp_path / "landing")
    land(folder, landing, names)
    out = st.delivery_summary_stream(spark, landing, str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=50)
    assert rows(out) == rows(delivery_summary(tables["deaths"]).select(*out.columns))


def test_register_merge_ignores_replayed_delivery(spark, tables, deliveries, tmp_path):
    folder, names = deliveries
    landing = str(tmp_path / "landing*")
    land(folder, str(tmp_path / "landing"), names)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    st.death_register_stream(spark, landing, table, ckpt, files_per_batch=60)
    # A delivery that is sent again keeps its file name.
    land(folder, str(tmp_path / "landing-again"), names[3:4])
    out = st.death_register_stream(spark, landing, table, ckpt, files_per_batch=60)
    assert rows(out) == rows(latest_versions(tables["deaths"]))


@pytest.mark.parametrize("stream", [st.new_lead_alerts_stream, st.death_summary_stream])
def test_owners_are_prepared_once_for_all_batches(spark, tables, deliveries, tmp_path, stream):
    folder, names = deliveries
    land(folder, str(tmp_path / "landing"), names[:40])
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        seen.add(1)
        return name

    owners = tables["owners"].withColumn("dnomlp", counted("dnomlp"))
    stream(spark, owners, str(tmp_path / "landing"), str(tmp_path / "t"), str(tmp_path / "c"), DEFAULT_AS_OF, files_per_batch=10)
    assert 0 < seen.value <= 2 * owners.count()


def test_alerts_once_per_account(spark, tables, deliveries, tmp_path):
    folder, names = deliveries
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    half = len(names) // 3
    land(folder, landing, names[:half])
    st.new_lead_alerts_stream(spark, tables["owners"], landing, table, ckpt, DEFAULT_AS_OF, files_per_batch=30)
    land(folder, landing, names[half:])
    out = st.new_lead_alerts_stream(spark, tables["owners"], landing, table, ckpt, DEFAULT_AS_OF, files_per_batch=40)
    sole = sole_owners(tables["owners"], DEFAULT_AS_OF).where(plausible_age("age"))
    links = link_owners_to_deaths(sole, tables["deaths"], owner_carry=("id_dnupro",),
                                  death_carry=("received_at", "source_file", "date_deces"))
    assert rows(out) == rows(st.first_links(links).select(*out.columns))
    assert out.count() == out.select("id_dnupro").distinct().count()


def test_batch_replayed_after_crash_changes_nothing(spark, tables, deliveries, tmp_path):
    folder, names = deliveries
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    land(folder, landing, names)
    first = st.death_summary_stream(spark, tables["owners"], landing, table, ckpt, DEFAULT_AS_OF, files_per_batch=40)
    before = rows(first)
    # Forget that the last batch finished, as if the job died after writing
    # its table version but before the stream checkpoint recorded it.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)
    again = st.death_summary_stream(spark, tables["owners"], landing, table, ckpt, DEFAULT_AS_OF, files_per_batch=40)
    assert os.path.exists(os.path.join(commits, str(last)))
    assert rows(again) == before


def test_new_checkpoint_on_existing_table_stops(spark, deliveries, tmp_path):
    folder, names = deliveries
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    land(folder, landing, names[:3])
    before = rows(st.delivery_summary_stream(spark, landing, table, ckpt))
    land(folder, landing, names[3:6])
    with pytest.raises(StreamingQueryException, match="another stream checkpoint"):
        st.delivery_summary_stream(spark, landing, table, str(tmp_path / "new"))
    assert rows(VersionedTable(spark, table, ()).read()) == before
    assert st.delivery_summary_stream(spark, landing, table, ckpt).count() == 6


def test_alerts_of_split_delivery_are_completed(spark, tables, tmp_path):
    # Register rows made up for the test: one delivery in two files, both naming the owner of one account.
    sole = sole_owners(tables["owners"], DEFAULT_AS_OF).where(plausible_age("age"))
    links = link_owners_to_deaths(sole, tables["deaths"], death_carry=tables["deaths"].columns)
    one = links.orderBy("id_dnupro", "nom", "date_deces").select(*tables["deaths"].columns).limit(1)
    parts = [one.withColumn("date_deces", F.lit(died)).withColumn("source_file", F.lit(name))
             for died, name in (("2019-01-01", "b"), ("2020-06-01", "a"))]
    landing, split, whole = (str(tmp_path / x) for x in ("landing", "split", "whole"))
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        out = st.new_lead_alerts_stream(spark, tables["owners"], landing, split, str(tmp_path / "c1"), DEFAULT_AS_OF)
    together = st.new_lead_alerts_stream(
        spark, tables["owners"], landing, whole, str(tmp_path / "c2"), DEFAULT_AS_OF, files_per_batch=9)
    assert rows(out) == rows(together)
    assert {(r["first_source_file"], r["first_date_deces"]) for r in out.collect()} == {("a", "2020-06-01")}
