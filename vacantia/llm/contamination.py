"""Benchmark passages inside documents, found by SimHash windows and verified exactly.

Windows as long as a benchmark item are laid over the documents. A window's
64-bit SimHash is cut into one block more than the radius, so that two
fingerprints within the radius agree on a whole block: joining on blocks
misses none. Window and item then count as the same passage when their bags
of word runs are similar enough.

Windows are only laid where they can match. A similar window keeps most of
an item's word runs, and every word out of place costs a run; so of a few
more words than runs may be missing, some must stand in their places. The
longest words serve, being the rarest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.tables import bound, read
from vacantia.operators.joins import bounded_broadcast

RADIUS = 15
#: Words of an item that must stand in their places for a window to be laid.
IN_PLACE = 3
_BLOCK_BITS = 64 // (RADIUS + 1)


def words_of(text: Column) -> Column:
    """Lower-case words; everything but letters and digits separates."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_runs(words: Column, n: int) -> Column:
    """Every run of ``n`` words, or all words when there are fewer. A repeated run counts up, so sets act as bags."""
    def numbered(runs: Column) -> Column:
        counted = F.transform(runs, lambda run, i: F.concat_ws(
            "|", run, F.size(F.filter(F.slice(runs, F.lit(1), i), lambda x: x == run))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.transform(
            runs, lambda run: F.concat(run, F.lit("|0")))).otherwise(counted)

    return bound(words, lambda own: bound(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(own) - (n - 1), F.lit(1))),
        lambda i: F.array_join(F.slice(own, i, F.lit(n)), " ")), numbered))


def simhash(words: Column) -> Column:
    """64 bits, each the majority among the words' hashes."""
    def majority(hashes: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
            lambda bits, i: F.shiftleft(bits, 1).bitwiseOR(F.when(F.aggregate(
                hashes, F.lit(0), lambda ones, h: ones + F.getbit(h, i).cast("int")) * 2 > F.size(hashes),
                F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), majority)


def _with_blocks(df: DataFrame) -> DataFrame:
    values = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("bits", i * _BLOCK_BITS).bitwiseAND(
        F.lit(2 ** _BLOCK_BITS - 1)).alias("value")) for i in range(RADIUS + 1)])
    return df.withColumn("part", F.explode(values)).select("*", "part.*").drop("part")


def _places(documents: DataFrame, items: DataFrame, n: int, similarity: float) -> DataFrame:
    """(doc_id, text_hash, item_id, start, similarity) of every window that is close enough to an item."""
    items = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0").select(
        "item_id", "words", F.size("words").alias("size"), simhash(F.col("words")).alias("bits"),
        word_runs(F.col("words"), n).alias("runs"))
    missing = F.floor(F.size("runs") * (1 - similarity) + 1e-9).cast("int")
    by_length = F.array_sort(F.transform("words", lambda w, i: F.struct((-F.length(w)).alias("l"), w.alias("word"), i.alias("at"))))
    # Words put in or left out before an anchor shift the window.
    anchors = items.select(
        "item_id", "size", F.explode(F.slice(by_length, F.lit(1), missing + IN_PLACE)).alias("a"),
        F.floor(missing / max(1, n - 1)).cast("int").alias("shift"), F.least(F.lit(IN_PLACE), F.col("size") - missing).alias("needed")
    ).select(F.xxhash64("a.word").alias("word"), "item_id", "size", "a.at", "shift", "needed")

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    placed = texts.select("doc_id", "text_hash", F.posexplode(words_of(F.col("text"))).alias("place", "w")).select(
        "doc_id", "text_hash", "place", F.xxhash64("w").alias("word"))
    start = F.col("place") - F.col("at")
    windows = placed.join(bounded_broadcast(anchors), "word").select(
        "doc_id", "text_hash", "item_id", "size", "at", "needed",
        F.explode(F.sequence(start - F.col("shift"), start + F.col("shift"))).alias("start")).groupBy(
        "doc_id", "text_hash", "item_id", "size", "needed", "start").agg(F.count("*").alias("found")).where("found >= needed").select(
        "doc_id", "text_hash", F.greatest("start", F.lit(0)).alias("start"), "size").distinct()
    wanted = windows.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    wanted = wanted.toDF("wanted_id", "wanted_hash", "windows")
    same_text = F.col("wanted_id").eqNullSafe(F.col("doc_id")) & (F.col("wanted_hash") == F.col("text_hash"))
    held = texts.join(wanted, same_text).select(
        "doc_id", "text_hash", F.explode(bound(words_of(F.col("text")), lambda words: F.transform("windows", lambda w: F.struct(
            w["start"].alias("start"), w["size"].alias("size"), F.slice(words, w["start"] + 1, w["size"]).alias("words"))
        ))).alias("w")).select("doc_id", "text_hash", "w.*")
    marked = _with_blocks(held.withColumn("bits", simhash(F.col("words"))))
    close = marked.join(bounded_broadcast(_with_blocks(items.select("item_id", "size", "bits", "runs")).withColumnRenamed(
        "bits", "item_bits")), ["size", "block", "value"]).where(
        F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    first = F.array_position(F.array(*[F.shiftrightunsigned(F.col("bits").bitwiseXOR(F.col("item_bits")), i * _BLOCK_BITS).bitwiseAND(
        F.lit(2 ** _BLOCK_BITS - 1)) for i in range(RADIUS + 1)]), F.lit(0).cast("long")) - 1
    checked = close.where(F.col("block") == first).select(
        "doc_id", "text_hash", "item_id", "start", "runs", word_runs(F.col("words"), n).alias("own")).select(
        "doc_id", "text_hash", "item_id", "start",
        (F.size(F.array_intersect("runs", "own")) / F.size(F.array_union("runs", "own"))).alias("similarity"))
    return checked.where(F.col("similarity") >= similarity)


def leaked_items(documents: DataFrame, items: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start_word, similarity): each item that a document holds, at its best place.

    ``documents`` needs doc_id and text, ``items`` item_id and text; further
    columns are ignored. Similarity is that of the bags of ``n``-word runs
    of the item and of an equally long window: shared runs by all runs.
    Items and documents without words match nothing. Repeated rows are
    reported once. The items are few next to the documents; tables made of
    them are broadcast up to a checked number of rows.
    """
    return _places(documents, items, n, similarity).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.similarity")


def without_items(documents: DataFrame, items: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """``documents`` that hold none of the items. Others with the same doc_id as one that does, or also without any, stay."""
    leaked = _places(documents, items, n, similarity).select(
        F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(documents["text"]) == leaked["leaked_hash"])
    return documents.join(leaked, same, "left_anti")


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or nearly so."""
    return leaked_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
