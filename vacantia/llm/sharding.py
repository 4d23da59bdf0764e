"""Random order for tables larger than memory, in two passes, written as shards.

First every record goes to a bucket of its shard, at random but evenly, by a
seeded hash; a bucket fits in one task's memory. Then each bucket is
shuffled (Spark's ``shuffle`` is a Fisher-Yates shuffle) and written.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.tables import read
from vacantia.operators.joins import bounded_broadcast
from vacantia.session import scratch_path


def shard_of(key: Column, shards: int) -> Column:
    """The shard whose hash with the key is highest. One more shard only takes keys away from the others."""
    scores = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.xxhash64(key, i), i.alias("shard")))
    return F.array_max(scores)["shard"]


def _key_hash(key: Column, text: Column) -> Column:
    return F.when(key.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))


def record_bytes(text: Column) -> Column:
    """Stored size of a record: its text in UTF-8 (none for null) and an eight-byte id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def write_buckets(df: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = 24,
                  seed: int = 11, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Write ``df`` to ``path`` in random order as ``shards`` folders, and return what was written.

    Columns: record (the whole row), shard, bucket, place (in the bucket).
    The key and the number of shards alone decide the shard; for a null key
    the text stands in, so such rows spread as well. Repeated keys share a
    shard, but rows of one key spread over its buckets. An empty table gives
    no rows.
    """
    total = df.agg(F.sum(record_bytes(F.col(text)))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    placed = df.select(F.struct(*df.columns).alias("record")).select(
        "record", shard_of(_key_hash(F.col(f"record.{key}"), F.col(f"record.{text}")), shards).alias("shard"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(buckets)).cast("int").alias("bucket"))
    # Each bucket gets a task to itself: hashing would put several into one task's memory.
    (placed.withColumn("task", F.col("shard") * buckets + F.col("bucket")).repartitionById(shards * buckets, "task")
     .groupBy("task").agg(F.collect_list("record").alias("records"))
     .select((F.col("task") / buckets).cast("int").alias("shard"), (F.col("task") % buckets).alias("bucket"),
             F.posexplode(F.shuffle("records", F.lit(seed))).alias("place", "record"))
     .write.partitionBy("shard").parquet(path))
    return df.sparkSession.read.schema(
        f"bucket int, place int, record {placed.schema['record'].dataType.simpleString()}, shard int").parquet(path)


def with_slots(placed: DataFrame) -> DataFrame:
    """``placed`` with its place in the whole shard, gapless from 0, as slot instead of the place in the bucket.

    Needs every written row with shard, bucket and place. Narrow rows first:
    there are too many buckets in a large table to send their starts to all
    tasks, and the rows are then shuffled.
    """
    sizes = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    starts = sizes.select("shard", "bucket", F.expr(
        "coalesce(sum(n) OVER (PARTITION BY shard ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    ).alias("start"))
    return placed.join(bounded_broadcast(starts), ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place")).drop("start", "place")


def write_shards(df: DataFrame, path: str, **options) -> DataFrame:
    """``write_buckets`` with the same options, returning record, shard, bucket and slot (place in the shard)."""
    return with_slots(write_buckets(df, path, **options)).select("record", "shard", "bucket", "slot")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shuffled shards, with size and checksum, and the shard that each has once there is one more."""
    path = scratch_path(spark, f"shards-{uuid.uuid4().hex}")
    text, doc_id = F.col("record.text"), F.col("record.doc_id")
    placed = write_buckets(read(spark, tables_dir, "documents"), path, shards=shards).select(
        doc_id.alias("doc_id"), record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "bucket", "place",
        shard_of(_key_hash(doc_id, text), shards + 1).alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
