"""Join helpers with explicit size bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reference tables broadcast only below this many rows. France has about
# 35,000 municipalities; the bound leaves room for any national code list
# while keeping a broadcast under a few tens of megabytes.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with a cheap aggregate over the (small) input;
    above the bound the DataFrame is returned unmarked and the join falls
    back to a shuffle join planned by Spark.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def meeting_parts(rows: DataFrame, keys: Sequence[str], row_id: str, part_rows: int) -> DataFrame:
    """Lay out ``rows`` so that every two rows with equal keys meet, in parts of about ``2 * part_rows`` rows at most.

    Adds ``low`` and ``high``, the numbers of the two parts that meet; group by
    the keys and both. Keys with a single row are dropped, as it has nothing
    to meet. ``row_id`` deals rows to parts.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    parts = F.ceil(F.col("_rows") / part_rows).cast("int")
    own = rows.join(sizes, list(keys)).withColumn("_parts", parts).withColumn("_own", F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int"))
    met = own.withColumn("_met", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return met.select(*rows.columns, F.least("_own", "_met").alias("low"), F.greatest("_own", "_met").alias("high"))


def looked_up_keys(rows: DataFrame, group: Column, keys: Column, probes: DataFrame) -> DataFrame:
    """Each row once for each of its ``keys`` that some row of ``probes`` (``_group``, ``_probe``) looks up in the same group.

    Adds the key as ``_key``. A row goes to its group once and isn't sent
    under the many keys that nothing looks up. A group's list of keys is
    bounded by the number of different keys, not by the rows.
    """
    wanted = probes.groupBy("_group").agg(F.collect_set("_probe").alias("_wanted"))
    return rows.join(wanted, group == F.col("_group")).withColumn(
        "_key", F.explode(F.array_intersect(keys, F.col("_wanted")))).drop("_group", "_wanted")
