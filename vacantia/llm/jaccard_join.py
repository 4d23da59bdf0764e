"""Near-copy documents by exact Jaccard similarity of word-run sets.

Prefix filtering: put every set in one global token order. Two sets that
reach the threshold must then share a token among the first few of each.
That holds for any order, so a candidate pair has to pass under several
orders before its texts are fetched and compared exactly.

With a few tokens more of each set, the two must share several. Unrelated texts
meet in one token or two by chance, and the more often the larger the table is;
long ones meet in more, so they must also share more.
A set that shares fewer of its first tokens with all others is left out early.

Texts don't travel to be filtered. Each set has a sketch: its first tokens
under the further orders, shortened, and a bit map in which every token flips
one bit. Two maps differ in at most as many bits as the sets do in tokens,
so no pair above the threshold is lost. Documents that share a first token
are laid in blocks, and of each block's candidates a tree of the closest ones
is compared by text. Where all of a tree's links hold, its documents are one
class whatever the other pairs are; where one fails, all pairs of that tree
are compared.

Each order puts tokens last that many documents share, or that consist of such
frequent words that unrelated documents come to share them by chance. So
neither a common passage nor mere size of the table brings unrelated documents
together. Which tokens those are only steers the cost; no result depends on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacantia.llm.components import connected_components
from vacantia.llm.tables import read, small_batches, written
from vacantia.llm.words import distinct, run_hashes, word_hashes
from vacantia.operators.joins import bounded_broadcast

#: A token counts as common when one document in this many holds it, in some part of the table.
COMMON_SHARE = 5_000
#: Common tokens ranked one by one; the most frequent ones win. Bounds the broadcast (16 bytes each).
COMMON_MAX = 500_000
#: Tokens that a task holds at once while it looks for common ones.
COUNTED_AT_ONCE = 1 << 21
#: Words are counted by the first bits of their hashes; few words of a text share a count with a more frequent one.
WORD_BITS = 16
#: Tokens expected less than once in this many (as a power of two) tables of this size are all equally rare.
CHANCE_BITS = 10
#: Documents of a block; one task compares two blocks at most.
BLOCK = 512
#: Times that a gathering of more than one block is dealt into blocks, each time anew.
DEALS = 2
ORDERS = 3
#: First tokens that two similar sets share at least, and one more for each ``SHARED_PART`` of them, as long sets share more by chance;
#: all that they share, where those are fewer.
SHARED = 4
SHARED_PART = 16
#: Times that a gathering of documents is joined with those next to it before it is cut into blocks.
GATHERINGS = 1
#: Ids of documents that are sent to every executor, about 100 bytes each, to find sketches and texts without shuffling all of them.
SENT_MAX = 1_000_000
#: An odd factor for each order.
_SEEDS = np.array([1, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5], np.uint64)

_SIGNATURE = "doc_id long, text_hash long, n_shingles long, set_id long, prefix array<long>, bits binary, others array<binary>"


def prefix_length(size: int, percent: int) -> int:
    """Tokens of a set to look at, so that no pair at ``percent`` or more is missed. Each token more is one more that a pair shares."""
    return size - -(-percent * size // 100) + 1


def shared_length(size: int, percent: int) -> int:
    """How many of their first tokens two similar sets of this size or more share at least, if ``first_length`` are taken of each."""
    return SHARED + prefix_length(size, percent) // SHARED_PART


def first_length(size: int, percent: int) -> int:
    return prefix_length(size, percent) + shared_length(size, percent) - 1


def token_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    return (distinct(run_hashes(words, n)) for words in word_hashes(texts))


def set_id(tokens: np.ndarray) -> int:
    """One number for a set. Among a billion sets, two different ones share it with a chance of 3 in 100."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


class Frequencies(NamedTuple):
    """What is known of how often tokens occur."""

    #: Common tokens, sorted, and the binary logarithm of how many documents hold each.
    tokens: np.ndarray
    held: np.ndarray
    #: By the first bits of a word's hash, the binary logarithm of one in how many words it is; and that of all words.
    rarity: np.ndarray
    words: int


def held_often(sets: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens in at least ``least`` (two or more) of the sets, and in how many."""
    tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
    sets.clear()
    tokens.sort()
    found, more = np.unique(tokens[:1 - least][tokens[:1 - least] == tokens[least - 1:]], return_counts=True)
    return found, more + least - 1


def _counted_in_part(n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, held: np.ndarray, word: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), word)), pa.array(keys.astype(np.int64)), pa.array(held.astype(np.int64))], ["word", "key", "held"])

        def often(sets: list[np.ndarray]) -> pa.RecordBatch:
            tokens, held = held_often(sets, max(2, -(-len(sets) // COMMON_SHARE)))
            return rows(tokens.view(np.int64), held, False)

        seen = np.zeros(1 << WORD_BITS, np.int64)
        sets, size = [], 0
        for batch in small_batches(batches):
            for words in word_hashes(batch.column("text")):
                np.add.at(seen, _word_bins(words), 1)
                sets.append(distinct(run_hashes(words, n)))
                size += len(sets[-1])
            if size > COUNTED_AT_ONCE:
                yield often(sets)
                sets, size = [], 0
        yield often(sets)
        bins = np.flatnonzero(seen)
        yield rows(bins, seen[bins], True)

    return count


def _word_bins(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def frequencies(documents: DataFrame, n: int) -> Frequencies:
    """Tokens that many documents share, and how frequent words are.

    Each part of the table reports the tokens that a fair share of its own
    documents hold, so none that is common overall goes unseen, and the
    report is at most ``COMMON_SHARE`` sets long.
    """
    counts = written(
        documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(_counted_in_part(n), "word boolean, key long, held long")
        .groupBy("word", "key").agg(F.sum("held").alias("held")), "common")
    tokens = counts.where("not word")
    # How many tokens are held by 2, 3, ... documents; beyond a million alike.
    room, least = COMMON_MAX, 1 << 62
    for held, size in tokens.groupBy(F.least("held", F.lit(1_000_000)).alias("held")).count().orderBy(F.desc("held")).collect():
        room -= size
        if room < 0:
            break
        least = held
    found = tokens.where(F.col("held") >= least).toPandas()
    common = found["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    words, seen = counts.where("word").toPandas(), np.ones(1 << WORD_BITS)
    seen[words["key"].to_numpy(np.int64)] = words["held"].to_numpy(np.float64)
    return Frequencies(common[order], np.log2(found["held"].to_numpy(np.float64)).astype(np.int64)[order],
                       np.log2(seen.sum() / seen).astype(np.int64), int(np.log2(seen.sum())))


def levelled_set(words: np.ndarray, n: int, known: Frequencies) -> tuple[np.ndarray, np.ndarray]:
    """The token set of a text's words, and how common each token is: 0 for the rare ones, and one more for each doubling."""
    runs = run_hashes(words, n)
    if not len(runs):
        return runs, runs
    order = np.argsort(runs)
    tokens = runs[order]
    first = np.concatenate(([True], tokens[1:] != tokens[:-1]))
    tokens = tokens[first]
    rarity = np.concatenate(([0], np.cumsum(known.rarity[_word_bins(words)])))
    # By chance, a run is as rare as its words together.
    log_held = known.words - (rarity[len(words) - len(runs) + 1:] - rarity[:len(runs)])[order][first]
    if len(known.tokens):
        at = np.minimum(np.searchsorted(known.tokens, tokens), len(known.tokens) - 1)
        log_held = np.where(known.tokens[at] == tokens, np.maximum(log_held, known.held[at]), log_held)
    return tokens, np.clip(log_held + CHANCE_BITS, 0, 63).astype(np.uint64)


def ordered_prefix(tokens: np.ndarray, level: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The first ``size`` tokens in the global order of ``seed``: rarer levels first, then by a product's high bits."""
    rank = (level << np.uint64(58)) | ((tokens * _SEEDS[seed]) >> np.uint64(6))
    return tokens[np.argpartition(rank, size - 1)[:size]] if size < len(tokens) else tokens


def flipped_bits(tokens: np.ndarray) -> np.ndarray:
    """A map of at least four bits for each token, and a power of two, in which every token flips the bit that it falls on."""
    size = max(64, 1 << (4 * len(tokens) - 1).bit_length())
    at = ((tokens * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) & np.uint64(size - 1)
    return np.packbits((np.bincount(at.astype(np.int64), minlength=size) & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _signatures(known, n: int, percent: int):
    def signature(words: np.ndarray) -> tuple:
        tokens, levels = levelled_set(words, n, known.value)
        if not len(tokens):
            return 0, None, None, None, None
        lengths = [f(len(tokens), percent) for f in (first_length, *[prefix_length] * (ORDERS - 1))]
        first, *others = (ordered_prefix(tokens, levels, length, order) for order, length in enumerate(lengths))
        return len(tokens), set_id(tokens), first.view(np.int64), flipped_bits(tokens).tobytes(), [
            (x >> np.uint64(48)).astype(np.uint16).tobytes() for x in others]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary()))
        for batch in small_batches(batches):
            columns = list(zip(*map(signature, word_hashes(batch.column("text"))), strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                ["doc_id", "text_hash", "n_shingles", "set_id", "prefix", "bits", "others"])

    return sign


class _Overlaps:
    """How many tokens each set of a list shares with the later ones."""

    def __init__(self, sets: list[np.ndarray]):
        self.ends = np.cumsum([0, *map(len, sets)])
        distinct_tokens, self.ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(distinct_tokens), bool)

    def with_later(self, i: int) -> np.ndarray:
        own = self.ids[self.ends[i]:self.ends[i + 1]]
        self.marked[own] = True
        shared = np.add.reduceat(self.marked[self.ids[self.ends[i + 1]:]].astype(np.int64), self.ends[i + 1:-1] - self.ends[i + 1])
        self.marked[own] = False
        return shared


def _flips(maps: list[np.ndarray], own: int, later: np.ndarray) -> np.ndarray:
    """In how many bits the map ``own`` differs from each of the ``later`` ones; larger maps are folded to the smaller size."""
    out, size = np.zeros(len(later), np.int64), len(maps[own])
    lengths = np.array([len(maps[j]) for j in later])
    for length in set(lengths.tolist()):
        which, shared = np.flatnonzero(lengths == length), min(length, size)
        mine = np.bitwise_xor.reduce(maps[own].reshape(-1, shared), axis=0)
        theirs = np.bitwise_xor.reduce(np.stack([maps[j] for j in later[which]]).reshape(len(which), -1, shared), axis=1)
        out[which] = np.bitwise_count(theirs ^ mine).sum(axis=1, dtype=np.int64)
    return out


def spanning_trees(size: int, edges: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of the edges (distance, i, j) those that connect as much, short ones first, as (i, j, which tree)."""
    root = list(range(size))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for _, i, j in sorted(edges):
        a, b = top(i), top(j)
        if a != b:
            root[b] = a
            kept.append((i, j))
    return [(i, j, top(i)) for i, j in kept]


def candidate_trees(rows: list[dict], percent: int) -> list[tuple[int, int, int]]:
    """Pairs (a, b, tree) of one block, or between two, that connect all candidates; pairs of one class are none."""
    if len(rows) < 2:
        return []
    sizes, side, known = (np.array([r[c] for r in rows]) for c in ("n_shingles", "side", "class"))
    maps = [np.frombuffer(r["bits"], np.uint64) for r in rows]
    orders = [_Overlaps([np.frombuffer(r["others"][k], np.uint16) for r in rows]) for k in range(ORDERS - 1)]
    between, edges = rows[0]["one"] != rows[0]["other"], []
    for i in range(len(rows) - 1):
        later = sizes[i + 1:]
        may = (100 * np.minimum(later, sizes[i]) >= percent * np.maximum(later, sizes[i])) & (known[i + 1:] != known[i])
        if between:
            may &= side[i + 1:] != side[i]
        near = np.flatnonzero(may)
        if not len(near):
            continue
        flips = _flips(maps, i, near + i + 1)
        # Sets of this similarity differ in at most this share of their tokens.
        close = flips * (100 + percent) <= (100 - percent) * (later[near] + sizes[i])
        near, flips = near[close], flips[close]
        for order in orders:
            if len(near):
                shared = order.with_later(i)[near] > 0
                near, flips = near[shared], flips[shared]
        edges += zip(flips.tolist(), [i] * len(near), (near + i + 1).tolist(), strict=True)
    return [(rows[i]["node"], rows[j]["node"], tree) for i, j, tree in spanning_trees(len(rows), edges)]


def _candidates(percent: int):
    """Trees of candidates; rows come sorted by the pair of blocks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, cell = [], None

        def found() -> pa.RecordBatch:
            a, b, trees = zip(*pairs, strict=True) if (pairs := candidate_trees(rows, percent)) else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{cell[0]} {cell[1]} {tree}" for tree in trees], pa.string()), pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                ["tree", "a", "b"])

        for batch in small_batches(batches):
            for row in batch.to_pylist():
                if cell != (row["one"], row["other"]):
                    yield found()
                    rows, cell = [], (row["one"], row["other"])
                rows.append(row)
        yield found()

    return search


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _verified(n: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = zip(token_sets(batch.column("text_a"), n), token_sets(batch.column("text_b"), n), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["text_a", "text_b"]).columns, pa.array([similar(*pair, percent) for pair in sets], pa.bool_())],
                ["tree", "a", "b", "linked"])

    return verify


def _all_pairs(n: int, percent: int):
    """Links (a, b) that connect all similar documents of each tree; rows come sorted by it."""
    def links_of(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        edges = []
        if len(sets) > 1:
            sizes, overlaps = np.array([len(x) for x in sets]), _Overlaps(sets)
            for i in range(len(sets) - 1):
                both = overlaps.with_later(i)
                edges += [(0, i, i + 1 + j) for j in np.flatnonzero(100 * both >= percent * (sizes[i + 1:] + sizes[i] - both)).tolist()]
        links = [(nodes[i], nodes[j]) for i, j, _ in spanning_trees(len(sets), edges)]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, sets, last = [], [], None
        for batch in small_batches(batches):
            for tree, node, tokens in zip(
                    *(batch.column(c).to_pylist() for c in ("tree", "node")), token_sets(batch.column("text"), n), strict=True):
                if tree != last:
                    yield links_of(nodes, sets)
                    nodes, sets, last = [], [], tree
                nodes.append(node)
                sets.append(tokens)
        yield links_of(nodes, sets)

    return compare


def _together(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _texts_of(nodes: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """(node, text): the text of one document of each set in ``nodes``."""
    holders = sets.join(nodes, "node").select("node", F.col("held.doc_id").alias("held_id"), F.col("held.text_hash").alias("held_hash"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("held_id")) & (F.col("text_hash") == F.col("held_hash"))
    return written(texts.join(bounded_broadcast(written(holders, "holders"), SENT_MAX), same).select("node", "text").dropDuplicates(["node"]), "texts")


def _links(cells: DataFrame, sets: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each cell (one, other, node, side, class)."""
    sketched = sets.select("node", "n_shingles", "bits", "others").join(bounded_broadcast(cells), "node")
    pairs = written(_together(sketched, "one", "other").mapInArrow(_candidates(percent), "tree string, a long, b long"), "candidates")
    ends = F.explode(F.array("a", "b")).alias("node")
    texts = _texts_of(pairs.select(ends).distinct(), sets, documents)
    sides = [texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    checked = written(pairs.join(sides[0], "a").join(sides[1], "b").select("tree", "a", "b", "text_a", "text_b").mapInArrow(
        _verified(n, percent), "tree string, a long, b long, linked boolean"), "checked")
    unsure = checked.join(checked.where("not linked").select("tree").distinct(), "tree", "left_semi").select("tree", ends).distinct()
    rest = _together(texts.join(bounded_broadcast(unsure), "node").select("tree", "node", "text"), "tree").mapInArrow(_all_pairs(n, percent), "a long, b long")
    return written(checked.where("linked").select("a", "b").union(rest), "links")


def _blocks(groups: DataFrame) -> DataFrame:
    """(node, block, deal, size): documents gathered under the smallest one that they share a first token with, in blocks."""
    gathered = groups.groupBy("node").agg(F.min("centre").alias("centre"))
    for _ in range(GATHERINGS):
        least = F.min("centre").over(Window.partitionBy("token")).alias("centre")
        gathered = groups.select("token", "node").join(gathered, "node").select("node", least).groupBy("node").agg(
            F.min("centre").alias("centre"))
    sizes = gathered.groupBy("centre").agg(F.count("*").alias("size")).where("size > 1")
    deals = F.explode(F.sequence(F.lit(0), F.when(F.col("size") > BLOCK, DEALS - 1).otherwise(0))).alias("deal")
    piece = F.pmod(F.xxhash64("node", "deal"), F.ceil(F.col("size") / BLOCK))
    return gathered.join(sizes, "centre", "left").select("node", "centre", F.coalesce("size", F.lit(1)).alias("size")).select("*", deals).select(
        "node", F.concat_ws("/", "centre", "deal", piece).alias("block"), "deal", "size")


def _shared_tokens(signed: DataFrame, percent: int) -> DataFrame:
    """(token, node, n_shingles, centre): first tokens of each set that another set of like size has too.

    In the order of size, a set's nearest neighbour tells whether any is close enough.
    Tokens that the same sets share count as one, named by those sets. Copies share most of theirs.
    """
    heads = signed.select(F.explode("prefix").alias("token"), F.col("set_id").alias("node"), "n_shingles").repartition("token").distinct()
    token = Window.partitionBy("token")
    by_size = token.orderBy("n_shingles")
    size, smaller, larger = F.col("n_shingles"), F.lag("n_shingles").over(by_size), F.lead("n_shingles").over(by_size)
    alike = (100 * smaller >= percent * size) | (100 * size >= percent * larger)
    shared = heads.select("*", F.coalesce(alike, F.lit(False)).alias("alike")).where("alike").select(
        "node", "n_shingles", F.struct(F.bit_xor(F.xxhash64("node")).over(token).alias("token"), F.min("node").over(token).alias("centre")).alias("group"))
    by_set = shared.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.count("*").alias("shared"), F.collect_set("group").alias("groups"))
    # What a set shares with the smallest one that may be similar: ``shared_length`` of that one.
    smallest = F.ceil(percent * size / 100)
    least = SHARED + F.floor((smallest - F.ceil(percent * smallest / 100) + 1) / SHARED_PART)
    return by_set.where((F.col("shared") >= least) | (100 * F.col("shared") >= percent * size)).select(
        "node", "n_shingles", F.explode("groups").alias("group")).select("group.token", "node", "n_shingles", "group.centre")


def _meetings(groups: DataFrame, blocks: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Cells of two blocks, with the documents that share a first token but neither a block nor, so far, a class."""
    classes = blocks.where("deal = 0").join(roots.withColumnRenamed("root", "class"), "node", "left").select(
        "node", "block", F.coalesce("class", "node").alias("class"))
    shared = Window.partitionBy("token")
    mixed = groups.select("token", "node", "n_shingles").join(classes, "node").withColumn(
        "apart", (F.min("block").over(shared) < F.max("block").over(shared)) & (F.min("class").over(shared) < F.max("class").over(shared)))
    mixed = mixed.where("apart").drop("apart")
    met = mixed.groupBy("token", F.col("block").alias("met")).agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    size = F.col("n_shingles")
    return mixed.join(met, "token").where("block != met and not (class = low and class = high)").where(
        (100 * F.col("most") >= percent * size) & (100 * size >= percent * F.col("least"))).select(
        F.least("block", "met").alias("one"), F.greatest("block", "met").alias("other"), "node", F.col("block").alias("side"), "class").distinct()


def near_copies(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, first) of every document.

    ``documents`` needs doc_id and text; further columns are ignored. Two
    documents link when the sets of their ``n``-word runs have a Jaccard
    similarity of at least ``percent`` hundredths; component_id is the
    smallest doc_id reachable over links, and first marks the one document
    that has it (its exact repetitions too). text_hash is Spark's xxhash64 of
    the text. Repeated rows each get a row. A
    null, empty or blank text has no runs and links with nothing; a text of
    fewer than ``n`` words counts as one run. Null ids are kept.

    Equal sets are one node from the start. Blocks are first compared within
    themselves. Two blocks then meet only in documents that share a first
    token and aren't in one class yet, which leaves little of a large group
    of copies.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    known = spark.sparkContext.broadcast(frequencies(documents, n))
    signed = written(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(_signatures(known, n, percent), _SIGNATURE), "signatures")
    groups = written(_shared_tokens(signed, percent), "groups")
    blocks = written(_blocks(groups), "blocks")
    own = F.struct("doc_id", "text_hash")
    # Where these ids are broadcast, Spark filters by them before it groups, so other sketches aren't shuffled.
    met = bounded_broadcast(blocks.where("deal = 0").select("node"), SENT_MAX)
    sets = written(
        signed.where("set_id is not null").groupBy(F.col("set_id").alias("node")).agg(
            F.min(own).alias("held"), *(F.first(c).alias(c) for c in ("n_shingles", "bits", "others")))
        .join(met, "node", "left_semi"), "sets")
    alone = blocks.where("size > 1").select(F.col("block").alias("one"), F.col("block").alias("other"), "node", F.col("block").alias("side"), F.col("node").alias("class"))
    roots = connected_components(_links(alone, sets, documents, n, percent))
    meetings = written(_meetings(groups, blocks, roots, percent), "meetings")
    if not meetings.isEmpty():
        more = _links(meetings, sets, documents, n, percent)
        if not more.isEmpty():
            roots = connected_components(more.union(roots))

    own = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    by_set = signed.where("set_id is not null").groupBy("set_id").agg(F.min(own).alias("least"))
    classes = by_set.join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left").select(
        "set_id", "least", F.coalesce("root", "set_id").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("least").alias("head"))
    heads = classes.join(smallest, "root").select("set_id", "head")
    head = F.coalesce("head", own)
    return signed.join(heads, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", head["doc_id"].alias("component_id"), (head == own).alias("first"))


def without_near_copies(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document left of each group of near copies: that with the smallest doc_id."""
    kept = near_copies(documents, n, percent).where("first").select(
        F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: four-word runs, similarity of 0.85 or more."""
    return near_copies(read(spark, tables_dir, "documents"), n=4, percent=85).select("doc_id", "n_shingles", "component_id")
