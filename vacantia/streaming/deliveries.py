"""Incremental jobs fed by monthly death-register deliveries.

Deliveries land as Parquet files in a folder; Structured Streaming reads
them with the declared schema, in arrival order, in micro-batches. Each
micro-batch is a static DataFrame inside ``foreachBatch``, so it can use the
full batch linkage (including hot-date splitting) against the static owner
tables. Results are merged into versioned tables whose version number is the
batch id: the stream checkpoint records which batches finished, and a batch
replayed after a failure finds its version already committed and changes
nothing. So a restart resumes after the last merged batch, losing and
repeating nothing. A merge into the summary, the lot layer or the register
rewrites only the key buckets that the batch touches.

Merges are associative folds, so batch boundaries do not matter:

* death summary: greatest date text, and a three-valued OR of each flag;
* delivery statistics: sums, least and greatest arrival times;
* alerts: an account is alerted by the first batch that links it, and never
  again; later rows with the alert's arrival time only complete it.

A table belongs to the checkpoint that it was first written with. A stream
with another checkpoint stops with an error before it changes anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacantia.operators.linkage import FLAGS, death_keys, flags_false_when_null, join_keys, owner_keys, plausible_age, summarise_links
from vacantia.operators.owners import sole_owners
from vacantia.plans.layers import lot_layer_rows
from vacantia.plans.register import (
    RECORD_KEY,
    TIE_BREAK,
    delivery_aggregates,
    merge_versions,
    register_as_versions, same_versions_once,
)
from vacantia.session import materialize
from vacantia.sources.schemas import DEATHS
from vacantia.sources.sinks import AppendLog, VersionedTable

SUMMARY_KEYS = ("id_dnupro", "age")
ALERT_SCHEMA = T.StructType([
    T.StructField("id_dnupro", T.StringType()),
    T.StructField("first_received", T.TimestampType()),
    T.StructField("first_source_file", T.StringType()),
    T.StructField("first_date_deces", T.StringType()),
])
#: The alert log also says whether a row completes an alert that an earlier batch issued.
ALERT_LOG_SCHEMA = T.StructType([*ALERT_SCHEMA.fields, T.StructField("completes", T.BooleanType())])


def read_deliveries(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the delivery files of ``landing`` in arrival order."""
    return (
        spark.readStream.schema(DEATHS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(stream: DataFrame, handler, checkpoint: str, *tables: VersionedTable | AppendLog) -> None:
    """Hand every new batch to ``handler``, which writes ``tables``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        for table in tables:
            table.claim(stream_id)
        handler(batch, batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _or3(a: Column, b: Column) -> Column:
    """OR where NULL means 'no parseable date yet' rather than unknown."""
    return F.coalesce(a | b, a, b)


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold two partial death summaries into one."""
    o = old.select(*SUMMARY_KEYS, *[F.col(c).alias(f"_o_{c}") for c in ("date_deces", *FLAGS)])
    n = new.select(*SUMMARY_KEYS, *[F.col(c).alias(f"_n_{c}") for c in ("date_deces", *FLAGS)])
    both = o.join(n, list(SUMMARY_KEYS), "full")
    return both.select(
        *SUMMARY_KEYS,
        F.greatest("_o_date_deces", "_n_date_deces").alias("date_deces"),
        *[_or3(F.col(f"_o_{f}"), F.col(f"_n_{f}")).alias(f) for f in FLAGS],
    )


class _Linker:
    """Links sole owners to each batch in turn; the owners are static, so they are found and prepared once, for the first batch."""

    def __init__(self, sole: DataFrame):
        self._sole = sole
        self._prepared: DataFrame | None = None

    def links(self, batch: DataFrame, death_carry: Sequence[str]) -> DataFrame:
        if self._prepared is None:
            self._prepared = materialize(owner_keys(self._sole, SUMMARY_KEYS))
        return join_keys(self._prepared, death_keys(batch, death_carry)).select(*SUMMARY_KEYS, *death_carry)


def _batch_summary(linker: _Linker, batch: DataFrame, as_of: date) -> DataFrame:
    return summarise_links(linker.links(batch, ("date_deces",)), as_of).select(*SUMMARY_KEYS, "date_deces", *FLAGS)


def _merge_summary_batch(summary: VersionedTable, linker: _Linker, batch: DataFrame, batch_id: int, as_of: date) -> DataFrame:
    """Merge one batch into the summary table and return the updated rows; more of them if it was merged before."""
    if summary.has_version(batch_id):
        return summary.read_changed(batch_id)
    partial = materialize(_batch_summary(linker, batch, as_of))
    summary.merge(partial, batch_id, lambda old, new: new if old is None else merge_summaries(old, new))
    return summary.read_changed(batch_id).join(partial.select(*SUMMARY_KEYS), list(SUMMARY_KEYS), "left_semi")


def death_summary_stream(
    spark: SparkSession, owners: DataFrame, landing: str, table_path: str, checkpoint: str, as_of: date,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep the death summary table current as deliveries arrive; return it."""
    linker = _Linker(sole_owners(owners, as_of))
    summary = VersionedTable(spark, table_path, ("id_dnupro",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_summary_batch(summary, linker, batch, batch_id, as_of)

    _run(read_deliveries(spark, landing, files_per_batch), handle, checkpoint, summary)
    return summary.read()


def delivery_summary_stream(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Running per-delivery statistics; a delivery split over batches stays one row."""
    table = VersionedTable(spark, table_path, ("source_file",))
    sums = ("rows", "late_rows", "no_death_date", "unknown_birth")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            return
        partial = batch.groupBy("source_file").agg(*delivery_aggregates())
        base = table.latest_before(batch_id)
        current = None if base is None else table.read(base)
        if current is None:
            table.commit(partial, batch_id)
            return
        both = current.unionByName(partial)
        merged = both.groupBy("source_file").agg(
            *[F.sum(c).cast("long").alias(c) for c in sums],
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        table.commit(merged.select(*partial.columns), batch_id)

    _run(read_deliveries(spark, landing, files_per_batch), handle, checkpoint, table)
    return table.read()


def first_links(links: DataFrame) -> DataFrame:
    """Per account: earliest arrival, its least delivery name and greatest death date."""
    arrivals = links.where("received_at is not null").groupBy("id_dnupro", "received_at").agg(
        F.min("source_file").alias("source_file"), F.max("date_deces").alias("date_deces"))
    return arrivals.groupBy("id_dnupro").agg(F.min(F.struct("received_at", "source_file", "date_deces")).alias("_first")).select(
        "id_dnupro", F.col("_first.received_at").alias("first_received"), F.col("_first.source_file").alias("first_source_file"),
        F.col("_first.date_deces").alias("first_date_deces"))


def completed_alerts(log: DataFrame) -> DataFrame:
    """One alert per account from the rows of the alert log."""
    return first_links(log.select(
        "id_dnupro", F.col("first_received").alias("received_at"), F.col("first_source_file").alias("source_file"),
        F.col("first_date_deces").alias("date_deces"))).select(*ALERT_SCHEMA.fieldNames())


def new_lead_alerts_stream(
    spark: SparkSession, owners: DataFrame, landing: str, table_path: str, checkpoint: str, as_of: date,
    files_per_batch: int = 1,
) -> DataFrame:
    """Alert once per account when a delivery first links its sole owner; return all alerts.

    A delivery may reach the stream in several batches. Rows with the arrival
    time of an alert (or an earlier one) update its delivery name and death
    date, and the log marks them as completing it.
    """
    linker = _Linker(sole_owners(owners, as_of).where(plausible_age("age")))
    alerts = AppendLog(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if alerts.has_batch(batch_id):
            return
        links = linker.links(batch, ("received_at", "source_file", "date_deces"))
        known = alerts.read(ALERT_LOG_SCHEMA).groupBy("id_dnupro").agg(F.min("first_received").alias("_known"))
        found = first_links(links).join(known, "id_dnupro", "left").where("_known is null or first_received <= _known")
        alerts.append(found.select(*ALERT_SCHEMA.fieldNames(), F.col("_known").isNotNull().alias("completes")), batch_id)

    _run(read_deliveries(spark, landing, files_per_batch), handle, checkpoint, alerts)
    return completed_alerts(alerts.read(ALERT_LOG_SCHEMA))


def deceased_owner_lots_stream(
    spark: SparkSession, lots: DataFrame, premises: DataFrame, owners: DataFrame, parcels: DataFrame,
    communes: DataFrame, landing: str, table_path: str, checkpoint: str, as_of: date, files_per_batch: int = 1,
) -> DataFrame:
    """Keep the lot layer current: only accounts touched by a batch are rebuilt.

    The merged death summary lives beside the layer; after each batch the
    layer rows of the touched accounts are recomputed and upserted by
    (id_local, klot). A layer row belongs to one account, and accounts are
    never removed by new deliveries, so the upsert reaches the same rows as
    a full rebuild.
    """
    sole = sole_owners(owners, as_of)
    linker = _Linker(sole)
    summary = VersionedTable(spark, f"{table_path.rstrip('/')}/_summary", ("id_dnupro",))
    layer = VersionedTable(spark, f"{table_path.rstrip('/')}/layer", ("id_local", "klot"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if layer.has_version(batch_id):
            return
        touched = _merge_summary_batch(summary, linker, batch, batch_id, as_of)
        accounts = flags_false_when_null(touched.where(plausible_age("age")))
        rows = lot_layer_rows(lots, premises, accounts, parcels, communes)
        layer.upsert(rows, batch_id)

    _run(read_deliveries(spark, landing, files_per_batch), handle, checkpoint, summary, layer)
    out = layer.read()
    if out is None:
        empty = lot_layer_rows(lots, premises, sole.limit(0).select(
            "id_dnupro", "age", F.lit(None).cast("string").alias("date_deces"),
            *[F.lit(False).alias(f) for f in FLAGS]), parcels, communes)
        return empty
    return out


def death_register_stream(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Merge deliveries into one register holding the latest version of each record.

    Beside each register version the table keeps the names of all files merged
    so far. A file of the same name is a repetition, whatever folder it comes
    from, and is skipped, in the same batch or later. Files of different names
    all count, even with equal rows, so a delivery split over several files
    is merged whole. A batch interrupted between the two writes is redone from
    the previous committed state.
    """
    root = table_path.rstrip("/")
    register = VersionedTable(spark, f"{root}/register", RECORD_KEY)
    merged = VersionedTable(spark, f"{root}/_files", ("name",))

    def folded(old: DataFrame | None, versions: DataFrame) -> DataFrame:
        if old is not None:
            versions = same_versions_once(register_as_versions(old).unionByName(versions))
        return merge_versions(versions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if register.has_version(batch_id):
            return
        seen_before = merged.latest_before(batch_id)
        new = batch.select("_file", F.regexp_extract("_file", "[^/]+$", 0).alias("name")).groupBy("name").agg(F.min("_file").alias("_file"))
        if seen_before is not None:
            new = new.join(merged.read(seen_before), "name", "left_anti")
        versions = batch.join(new, "_file", "left_semi").groupBy(*RECORD_KEY, "received_at", "date_deces").agg(
            F.count(F.lit(1)).alias("_n"), F.min(F.struct(*TIE_BREAK)).alias("_tie")
        )
        known = new.select("name")
        if seen_before is not None:
            known = merged.read(seen_before).unionByName(known)
        merged.commit(known, batch_id)
        register.merge(materialize(versions), batch_id, folded)

    deliveries = read_deliveries(spark, landing, files_per_batch).withColumn("_file", F.input_file_name())
    _run(deliveries, handle, checkpoint, register, merged)
    return register.read()
