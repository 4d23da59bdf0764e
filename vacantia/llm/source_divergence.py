"""How far the word use of each source departs from other sources and from its language.

Only words that enough documents of a language hold are compared. They are
found by an exact count, then numbered without gaps by minimal perfect
hashes: one for each shard of a language's words, with the stored keys that
tell a word from a stranger with the same number. The hashes are sent to all
tasks, and a second pass over the texts adds the uses of each word to one
dense array for each source. If a language has more words than may be sent
at once, the pass is repeated for the next shards.

All arithmetic is on whole numbers, so results don't depend on how the table
is split.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacantia.llm.tables import read, written
from vacantia.llm.words import mix

MIN_DOCUMENTS = 3
SCALE_DIGITS = 9
TOP_TERMS = 200
#: Words that are sent to the tasks at once (about nine bytes each).
ROUND_TERMS = 8_000_000
#: Uses of a shard's words by all sources, held by one task.
SHARD_CELLS = 2_000_000
SHARD_TERMS = 50_000
#: Tasks whose counts of one source and shard are added up together.
MERGED_TASKS = 64
#: Numbers that a task's dense arrays hold together before they are handed on.
_SLOTS = 16_000_000
#: Different words that a task gathers before it hands them on.
_GATHERED = 500_000

_USES = "lang string, shard int, source string, task int, slots binary, uses binary, total long"
#: Runs of ASCII letters and of anything outside ASCII.
_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: bytes) -> list[bytes]:
    """Words of a text, A-Z in lower case."""
    return _TERM.findall(text.lower())


def _holding_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a part hold each word, by language."""
    held: Counter[tuple[str, bytes]] = Counter()

    def handed_on() -> pa.RecordBatch:
        langs, terms = zip(*held, strict=True) if held else ((), ())
        batch = pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(terms, pa.binary()), pa.array(held.values(), pa.int64())], ["lang", "term", "n"])
        held.clear()
        return batch

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            held.update((lang, term) for term in set(terms_of(text)))
            if len(held) > _GATHERED:
                yield handed_on()
    yield handed_on()


def hashes_of(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each word; the first is Spark's xxhash64."""
    return tuple(np.fromiter((xxhash.xxh64_intdigest(x, seed) for x in terms), np.uint64, len(terms)) for seed in (42, 7))


def build_hash(place: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Bits and level sizes of a minimal perfect hash of different values, and the values' order by their number.

    Each level has room for twice the values that are left. Those that have
    a place to themselves set its bit; the others go on to the next level.
    """
    words, sizes, order, left = [], [], [], np.arange(len(place))
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        at = (mix(place[left], len(sizes) + 1) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size)[at] == 1
        bits = np.zeros(size, np.uint8)
        bits[at[alone]] = 1
        words.append(np.packbits(bits, bitorder="little").view(np.uint64))
        sizes.append(size)
        order.append(left[alone][np.argsort(at[alone])])
        left = left[~alone]
    return np.concatenate(words), sizes, np.concatenate(order)


class PerfectHashes:
    """The hashes of some shards of one language, side by side; numbers run on from shard to shard."""

    def __init__(self, shards: int, rows: list[dict]):
        self.shards, self.held = shards, [r["shard"] for r in rows]
        self.words = np.concatenate([np.frombuffer(r["bits"], np.uint64) for r in rows])
        self.keys = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.int64)
        self.bases = np.cumsum([0, *(len(r["keys"]) // 8 for r in rows)])
        depth = max(len(r["sizes"]) for r in rows)
        self.sizes, self.starts = np.zeros((2, depth, shards), np.int64)
        at = 0
        for r in rows:
            for level, size in enumerate(r["sizes"]):
                self.sizes[level, r["shard"]], self.starts[level, r["shard"]] = size, at
                at += size

    def numbers(self, terms: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 for one that isn't among them."""
        place, key = hashes_of(terms)
        shard = np.mod(place.view(np.int64), self.shards)
        out, left = np.full(len(terms), -1), np.arange(len(terms))
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts, strict=True)):
            left = left[sizes[shard[left]] > 0]
            size = sizes[shard[left]]
            at = starts[shard[left]] + (mix(place[left], level + 1) % size.astype(np.uint64)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[at >> 6] + below)[hit]
            left = left[~hit]
        return np.where((out >= 0) & (self.keys[out] == key), out, -1)


def _numbered(table: pa.Table) -> pa.Table:
    """The perfect hash of one shard, its stored keys and its words, both in the order of their numbers."""
    terms = table["term"].to_pylist()
    place, key = hashes_of(terms)
    bits, sizes, order = build_hash(place)
    return pa.table({
        "lang": table["lang"][:1], "shard": table["shard"][:1], "bits": pa.array([bits.tobytes()], pa.binary()),
        "sizes": pa.array([sizes], pa.list_(pa.int64())), "keys": pa.array([key[order].tobytes()], pa.binary()),
        "terms": pa.array([[terms[i] for i in order]], pa.list_(pa.binary()))})


def _uses(hashes):
    """Counts each known word in each source's dense array."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, PerfectHashes] = hashes.value
        dense: dict[tuple[str, str], np.ndarray] = {}
        gathered: dict[tuple[str, str], Counter[bytes]] = {}

        def handed_on() -> pa.RecordBatch:
            rows = []
            for (lang, source), uses in dense.items():
                used, bases = np.flatnonzero(uses), known[lang].bases
                for shard, base, slots in zip(known[lang].held, bases, np.split(used, np.searchsorted(used, bases[1:])), strict=False):
                    if len(slots):
                        rows.append((lang, shard, source, (slots - base).astype(np.int32).tobytes(), uses[slots].astype(np.int64).tobytes(), int(uses[slots].sum())))
            dense.clear()
            kinds = {"lang": pa.string(), "shard": pa.int32(), "source": pa.string(), "slots": pa.binary(), "uses": pa.binary(), "total": pa.int64()}
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)], list(kinds))

        def added() -> Iterator[pa.RecordBatch]:
            for group, found in gathered.items():
                numbers = known[group[0]].numbers(list(found))
                uses = np.fromiter(found.values(), np.int32, len(found))
                if group not in dense:
                    if sum(map(len, dense.values())) + known[group[0]].bases[-1] > _SLOTS:
                        yield handed_on()
                    dense[group] = np.zeros(known[group[0]].bases[-1], np.int32)
                dense[group][numbers[numbers >= 0]] += uses[numbers >= 0]
            gathered.clear()

        for batch in batches:
            size = 0
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                if lang in known:
                    found = gathered.setdefault((lang, source), Counter())
                    size -= len(found)
                    found.update(terms_of(text))
                    size += len(found)
                    if size > _GATHERED:
                        yield from added()
                        size = 0
            yield from added()
        yield handed_on()

    return count


def _added(table: pa.Table) -> pa.Table:
    """One row in place of several with counts of the same source and shard."""
    slots = np.concatenate([np.frombuffer(x, np.int32) for x in table["slots"].to_pylist()])
    uses = np.concatenate([np.frombuffer(x, np.int64) for x in table["uses"].to_pylist()])
    kept, at = np.unique(slots, return_inverse=True)
    total = np.zeros(len(kept), np.int64)
    np.add.at(total, at, uses)
    return table.slice(0, 1).select(["lang", "shard", "source", "task"]).append_column("slots", pa.array([kept.tobytes()], pa.binary())).append_column(
        "uses", pa.array([total.tobytes()], pa.binary())).append_column("total", pa.array([int(total.sum())]))


def _merged(uses: DataFrame) -> DataFrame:
    """Counts of all tasks added up group by group, until few rows are left for each source and shard.

    So a source with a large share of the corpus isn't gathered at once, and
    what a task reads in the end doesn't grow with the number of tasks.
    """
    while (uses.agg(F.max("task")).first()[0] or 0) >= MERGED_TASKS:
        grouped = uses.withColumn("task", (F.col("task") / MERGED_TASKS).cast("int"))
        uses = written(grouped.groupBy("lang", "shard", "source", "task").applyInArrow(_added, _USES), "merged-uses")
    return uses


def shares(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (uses + 1) / total), by long division, so that no step leaves 64 bits."""
    rest, out = uses + 1, np.zeros_like(uses)
    for _ in range(SCALE_DIGITS // 3):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def _compared(groups):
    """Differences over one shard's words: summed for pairs of sources, and each source's leading words."""
    def compare(key, cells: pa.Table, shard: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        sources, totals, kinds = groups.value[lang]
        terms = shard["terms"][0].as_py()
        uses = np.zeros((len(sources), len(terms)), np.int64)
        index = {source: i for i, source in enumerate(sources)}
        for row in cells.to_pylist():
            uses[index[row["source"]], np.frombuffer(row["slots"], np.int32)] += np.frombuffer(row["uses"], np.int64)
        p = shares(uses, (np.array(totals) + kinds)[:, None])
        q = shares(uses.sum(axis=0), np.array(sum(totals) + kinds))
        rows = []
        for i, source in enumerate(sources):
            # Sums that other shards' sums are added to.
            apart = ((p - p[i]) ** 2 // p[i]).sum(axis=1)
            rows += [(other, "pair", source.encode(), int(value)) for j, (other, value) in enumerate(zip(sources, apart, strict=True)) if j != i]
            ahead = np.flatnonzero((uses[i] > 0) & (p[i] > q))
            value = (p[i, ahead] - q[ahead]) ** 2 // q[ahead]
            if len(ahead) > TOP_TERMS:
                leading = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                ahead, value = ahead[leading], value[leading]
            best = sorted(zip((-value).tolist(), (terms[k] for k in ahead), strict=True))[:TOP_TERMS]
            rows += [(source, "term", term, -less) for less, term in best]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.table({"lang": pa.array([lang] * len(rows), pa.string()), "source": pa.array(columns[0], pa.string()),
                         "part": pa.array(columns[1], pa.string()), "item": pa.array(columns[2], pa.binary()),
                         "value": pa.array(columns[3], pa.int64())})

    return compare


def _rounds(sizes: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int]]]:
    """Shards (language, shard, words) in runs that may be sent together."""
    held, total = [], 0
    for lang, shard, n in sizes:
        if held and total + n > ROUND_TERMS:
            yield held
            held, total = [], 0
        held.append((lang, shard))
        total += n
    if held:
        yield held


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, part, item, value, rank): where each source's word use departs most.

    A word counts if at least ``min_documents`` documents of its language
    hold it. Its share in a group of documents is its uses plus one, in
    billionths of all uses plus the number of words, plus one. The value of
    a share p against q is (p - q) squared over q, rounded down. Part
    ``pair`` compares a source with every other one of its language: q is
    the other's share, and the value is summed over all words. Part ``term``
    lists the 200 words that the source uses most above its language's share.
    Ranks go by value, then by item.

    Needs lang, source and text; null counts as empty text in all three, and
    further columns are ignored. Repeated rows count as documents of their
    own. A language without shared words gives pairs with value 0. An empty
    table gives no rows.
    """
    spark = documents.sparkSession
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    documents = documents.select(*columns)
    texts = documents.withColumn("text", F.col("text").cast("binary"))
    kept = written(
        texts.select("lang", "text").mapInArrow(_holding_documents, "lang string, term binary, n long")
        .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("lang", "term"), "terms")

    # One row for each source of each language; the result itself has as many rows as these have pairs.
    sources: dict[str, list[str]] = {}
    for lang, source in documents.select("lang", "source").distinct().collect():
        sources.setdefault(lang, []).append(source)
    kinds = dict(kept.groupBy("lang").count().collect())
    shards = {lang: -(-n // max(1, min(SHARD_TERMS, SHARD_CELLS // len(sources[lang])))) for lang, n in kinds.items()}
    count = F.element_at(F.create_map(*[F.lit(x) for item in (shards or {"": 1}).items() for x in item]), F.col("lang"))
    hashes = written(
        kept.withColumn("shard", F.pmod(F.xxhash64("term"), count).cast("int")).groupBy("lang", "shard").applyInArrow(
            _numbered, "lang string, shard int, bits binary, sizes array<long>, keys binary, terms array<binary>"), "word-hashes")

    uses = None
    sizes = [tuple(r) for r in hashes.select("lang", "shard", F.size("terms")).orderBy("lang", "shard").collect()]
    for sent in _rounds(sizes):
        (first, low), (last, high) = sent[0], sent[-1]
        place = F.struct("lang", "shard")
        rows = hashes.where(place.between(F.struct(F.lit(first), F.lit(low)), F.struct(F.lit(last), F.lit(high)))).drop("terms").orderBy(
            "lang", "shard").collect()
        by_lang: dict[str, list[dict]] = {}
        for row in rows:
            by_lang.setdefault(row["lang"], []).append(row.asDict())
        ready = spark.sparkContext.broadcast({lang: PerfectHashes(shards[lang], mine) for lang, mine in by_lang.items()})
        found = written(texts.mapInArrow(
            _uses(ready), "lang string, shard int, source string, slots binary, uses binary, total long").withColumn(
                "task", F.spark_partition_id()).select("lang", "shard", "source", "task", "slots", "uses", "total"), "word-uses")
        uses = found if uses is None else uses.union(found)

    totals = {} if uses is None else {(r[0], r[1]): r[2] for r in uses.groupBy("lang", "source").agg(F.sum("total")).collect()}
    pairs = spark.createDataFrame([(lang, x) for lang, mine in sources.items() for x in mine], "lang string, source string")
    pairs = pairs.join(pairs.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value).alias("rank")
    if uses is None:
        return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")).select("*", rank)

    groups = spark.sparkContext.broadcast(
        {lang: (mine, [totals.get((lang, x), 0) for x in mine], kinds.get(lang, 0)) for lang, mine in sources.items()})
    compared = written(
        _merged(uses).groupBy("lang", "shard").cogroup(hashes.select("lang", "shard", "terms").groupBy("lang", "shard")).applyInArrow(
            _compared(groups), "lang string, source string, part string, item binary, value long")
        .withColumn("item", F.col("item").cast("string")), "word-differences")
    summed = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    all_pairs = pairs.join(summed, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")).select("*", rank)
    return all_pairs.union(compared.where("part = 'term'").select("*", rank).where(F.col("rank") <= TOP_TERMS))


def document_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word use of all sources of the documents table, compared within each language."""
    return audit_sources(read(spark, tables_dir, "documents"))
