"""Table sinks: map layers, quarantine tables and versioned keyed tables.

Layers are written with the geometry column tagged as WKB in SRID 2154.
Layers, quarantines and keyed tables merged into over time are all kept as a
series of committed Parquet snapshots (``_versions/<version>``): a merge reads
the latest snapshot, writes the next one beside it and marks it committed, so
a reader never sees a half-written table, a replayed version is skipped
(idempotent merges and exactly-once stream batches), and each snapshot is a
lineage cut. A merged table is divided into buckets by its keys. A merge
writes only the buckets that hold changed keys, and the new version goes on
using the other buckets' folders of earlier versions.

Spark passes over folders that start with an underscore, so a plain read of
the table's own folder fails instead of mixing versions; the file
``_current`` names the folders to read, one on a line. Paths go through the
Hadoop file-system API, so the same code works on local disks, HDFS and
object stores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.geometry import SRID, tag_srid
from vacantia.session import materialize

VERSIONS = "_versions"
BATCHES = "_batches"
#: Buckets of a merged table. Small batches touch few of many buckets; each costs a file per merge that touches it.
BUCKETS = 64


def write_layer(
    df: DataFrame, path: str, geometry: str | None = "geom", srid: int = SRID,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write a report as the new content of the layer table at ``path``.

    Each write commits a new version folder under ``path``; readers
    (``read_layer``) see only the latest committed version, so a rerun
    replaces the layer whole while nothing already written is deleted.
    ``partition_by`` (for example a department column) splits a national
    layer into folders that map servers and later jobs can prune. Returns
    the folder of the version written.
    """
    if geometry and geometry in df.columns:
        df = tag_srid(df, geometry, srid)
    table = VersionedTable(df.sparkSession, path, ())
    version = table.next_version()
    table.commit(df, version, partition_by)
    return table.version_path(version)


def write_quarantine(df: DataFrame, path: str) -> str:
    """Write rejected rows as a new version of a quarantine table; an empty table is fine."""
    table = VersionedTable(df.sparkSession, path, ())
    version = table.next_version()
    table.commit(df, version)
    return table.version_path(version)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed version of a layer or quarantine table."""
    df = VersionedTable(spark, path, ()).read()
    if df is None:
        raise FileNotFoundError(f"no committed layer under {path}")
    return df


class _FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.root = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.path(*parts)))

    def children(self, *parts: str) -> list[str]:
        if not self.exists(*parts):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(*parts)) if s.isDirectory()]

    def write_text(self, text: str, *parts: str) -> None:
        out = self.fs.create(self.path(*parts), True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read_text(self, *parts: str) -> str | None:
        """The content of a small file, or None if there is none."""
        if not self.exists(*parts):
            return None
        file = self.fs.open(self.path(*parts))
        try:
            return bytes(file.readAllBytes()).decode()
        finally:
            file.close()


class _StreamTarget:
    """A table that one stream writes, with the stream's batch numbers as versions."""

    STREAM = "_stream"

    def is_empty(self) -> bool:
        raise NotImplementedError

    def claim(self, stream: str) -> None:
        """Raise an error if another stream wrote this table.

        A stream with a new checkpoint counts its batches from 0 again. On a
        table that has those versions its batches would pass for repetitions
        and be skipped, so it must not go on.
        """
        owner = self._home.read_text(self.STREAM)
        if owner == stream:
            return
        if not self.is_empty():
            raise RuntimeError(
                f"{self.path} was written with another stream checkpoint; go on with that checkpoint, "
                "or give the new one a table of its own")
        self._home.write_text(stream, self.STREAM)


class VersionedTable(_StreamTarget):
    """A keyed table stored as committed snapshots under one folder.

    ``buckets`` counts when the table is first merged into; later merges keep
    to the number that the stored buckets were made with.
    """

    COMMITTED = "_COMMITTED"
    CURRENT = "_current"
    FOLDERS = "_folders"
    BUCKET = "_bucket"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self._home = _FileSystem(spark, self.path)
        self._fs = _FileSystem(spark, f"{self.path}/{VERSIONS}")

    def versions(self) -> list[int]:
        return sorted(int(name) for name in self._fs.children() if self._fs.exists(name, self.COMMITTED))

    def is_empty(self) -> bool:
        return not self.versions()

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSIONS}/{version:012d}"

    def folders(self, version: int) -> list[str]:
        """The folders, relative to the table's versions, that together hold the rows of ``version``."""
        listed = self._fs.read_text(f"{version:012d}", self.FOLDERS)
        return listed.splitlines() if listed else [f"{version:012d}"]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{VERSIONS}/{folder}" for folder in folders])

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        return None if version is None else self._read(self.folders(version))

    def read_changed(self, version: int) -> DataFrame:
        """The buckets that ``version`` wrote: all its changed rows and some others."""
        folders = self.folders(version)
        own = [folder for folder in folders if folder.startswith(f"{version:012d}")]
        return self._read(own) if own else self._read(folders).limit(0)

    def has_version(self, version: int) -> bool:
        return self._fs.exists(f"{version:012d}", self.COMMITTED)

    def _publish(self, version: int, folders: Sequence[str] | None = None) -> None:
        if folders is not None:
            self._fs.write_text("\n".join(folders), f"{version:012d}", self.FOLDERS)
        self._fs.write_text("", f"{version:012d}", self.COMMITTED)
        current = "\n".join(f"{VERSIONS}/{folder}" for folder in self.folders(self.latest_version()))
        self._home.write_text(current, self.CURRENT)

    def _write(self, df: DataFrame, version: int, partition_by: Sequence[str] | None) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))

    def commit(self, df: DataFrame, version: int, partition_by: Sequence[str] | None = None) -> bool:
        """Write ``df`` as ``version`` unless that version is already committed.

        Only this table's own uncommitted version folder (left by an
        interrupted attempt at the same version) is ever replaced.
        """
        if self.has_version(version):
            return False
        self._write(df, version, partition_by)
        self._publish(version)
        return True

    def latest_before(self, version: int) -> int | None:
        earlier = [v for v in self.versions() if v < version]
        return earlier[-1] if earlier else None

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _bucket_of(self, buckets: int) -> Column:
        """Names of buckets tell how many there are, so that a table can't be merged into with another number."""
        return F.concat_ws("-of-", F.pmod(F.xxhash64(*self.keys), F.lit(buckets)), F.lit(buckets))

    def merge(
        self, changes: DataFrame, version: int, fold: Callable[[DataFrame | None, DataFrame], DataFrame]
    ) -> bool:
        """Commit ``version``: the version before it with ``changes`` folded in.

        ``fold(old, changes)`` returns the new rows in place of both. ``old``
        holds the buckets with a key of ``changes`` and is None if there are
        none yet, so a row may depend on rows of the same key alone. Other
        buckets are neither read nor written. ``changes`` is read twice, so
        costly ones should be materialized before.
        """
        if self.has_version(version):
            return False
        base = self.latest_before(version)
        stored = {} if base is None else {folder.partition(f"/{self.BUCKET}=")[2]: folder for folder in self.folders(base)}
        whole = "" in stored
        buckets = self.buckets if whole or not stored else int(next(iter(stored)).rpartition("-")[2])
        bucket = self._bucket_of(buckets)
        # At most one short name a bucket.
        touched = {row[0] for row in changes.select(bucket).distinct().collect()}
        if not touched:
            if base is None:
                return self.commit(fold(None, changes), version)
            self._publish(version, list(stored.values()))
            return True
        old = [folder for name, folder in stored.items() if whole or name in touched]
        rows = fold(self._read(old) if old else None, changes)
        # Gathers each bucket in as few files as its size allows.
        self._write(rows.withColumn(self.BUCKET, bucket).hint("rebalance", self.BUCKET), version, [self.BUCKET])
        written = [f"{version:012d}/{name}" for name in self._fs.children(f"{version:012d}") if name.startswith(self.BUCKET)]
        self._publish(version, sorted([folder for folder in stored.values() if folder not in old] + written))
        return True

    def upsert(self, updates: DataFrame, version: int) -> bool:
        """Replace rows whose key appears in ``updates`` and insert the rest."""
        if self.has_version(version):
            return False

        def replaced(old: DataFrame | None, new: DataFrame) -> DataFrame:
            if old is None:
                return new
            return old.join(new.select(*self.keys).distinct(), self.keys, "left_anti").select(*new.columns).unionByName(new)

        return self.merge(materialize(updates), version, replaced)

    def replace(self, rows: DataFrame, version: int) -> bool:
        """Commit ``rows`` as the whole new content (inserts, updates and deletes)."""
        return self.commit(rows, version)


class AppendLog(_StreamTarget):
    """An append-only table of per-batch parts, each written once."""

    COMMITTED = "_COMMITTED"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._home = _FileSystem(spark, self.path)
        self._fs = _FileSystem(spark, f"{self.path}/{BATCHES}")

    def is_empty(self) -> bool:
        return not self._parts()

    def _parts(self) -> list[str]:
        return sorted(name for name in self._fs.children() if self._fs.exists(name, self.COMMITTED))

    def _part(self, batch: int) -> str:
        return f"{batch:012d}"

    def has_batch(self, batch: int) -> bool:
        return self._fs.exists(self._part(batch), self.COMMITTED)

    def append(self, df: DataFrame, batch: int) -> bool:
        """Write one batch's part unless it is committed; only its own unfinished part is replaced."""
        if self.has_batch(batch):
            return False
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCHES}/{self._part(batch)}")
        self._fs.write_text("", self._part(batch), self.COMMITTED)
        return True

    def read(self, schema) -> DataFrame:
        parts = [f"{self.path}/{BATCHES}/{name}" for name in self._parts()]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)
