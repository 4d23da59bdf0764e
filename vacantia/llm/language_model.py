"""Word-pair language model with deleted interpolation, learned from and applied to a whole corpus.

The probability of a word after another mixes three estimates: how often the
pair occurred among all uses of the first word, how often the word occurred
at all, and a uniform share for unseen words. The mixture depends on how
often the first word occurred. Its weights come from expectation-
maximisation on a part of the training documents that is left out of the
counts for that purpose.

The counts are too many for one machine. Each block of texts, a part of the
table or a share of a large one, sends its distinct words and pairs, sorted by hash, to where each range of
hashes is counted, and gets the corpus counts of its own ones back. The answer
is counts alone, in the order of the block's hashes: whoever has the texts can
tell which count is whose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.labelled import fold
from vacantia.llm.tables import read, small_batches, written
from vacantia.llm.words import mix, word_hashes

FOLDS = 7
HELD_OUT = 2
#: Training documents of this fold tune the mixture.
TUNING = 3
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
BUCKETS = 24
#: Text that is counted or scored at once, in bytes (about).
BLOCK_BYTES = 16 << 20
#: Quarter powers of two, in which the tuning part reports probabilities.
_STEPS = 4

#: Hashes leave their lowest bits to the use that a text is put to: neither of these, tuning, held out.
_MARKS = np.uint64(3)

_CELL = "part int, block int, pairs boolean, keys binary, rest binary, tuned binary"
_REPLY = "block int, part int, tuning boolean, pairs boolean, counts binary, rest_total long, rest_kinds long, total long, kinds long"


def packed(values: np.ndarray) -> bytes:
    """First bytes first, then all second bytes, and so on. Sorted hashes and small counts compress well this way."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def tokens_and_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens (the words, then the end) and of each with the token before it."""
    tokens = np.append(words, END)
    before = np.append(START, words)
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _hashes(texts: list[np.ndarray], pairs: bool, marks: list[int]) -> np.ndarray:
    """Hashes of all tokens or pairs of some texts, with each text's mark in the lowest bits."""
    keys, at = np.empty(sum(len(words) + 1 for words in texts), np.uint64), 0
    for words, mark in zip(texts, marks, strict=True):
        keys[at:at + len(words) + 1] = (tokens_and_pairs(words)[pairs] & ~_MARKS) | np.uint64(mark)
        at += len(words) + 1
    return keys


def _firsts(keys: np.ndarray, but: np.uint64 = np.uint64(0)) -> np.ndarray:
    """Where each distinct value of a sorted array begins, whatever the bits ``but`` are."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), (keys[1:] ^ keys[:-1]) > but)))


def _cells(block: int, texts: list[np.ndarray], folds: list[int], parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of one block, then its pairs, with their uses, cut by ranges of hashes."""
    marks = [{TUNING: 1, HELD_OUT: 2}.get(where, 0) for where in folds]
    for pairs in (False, True):
        keys = _hashes(texts, pairs, marks)
        keys.sort()
        first = _firsts(keys, _MARKS)
        counts = [np.add.reduceat((keys & _MARKS) == np.uint64(mark), first, dtype=np.int32) for mark in (0, 1)]
        keys = keys[first] & ~_MARKS
        ends = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))
        filled = np.flatnonzero(np.diff(ends, prepend=0, append=len(keys))).tolist()
        split = [np.split(x, ends) for x in (keys, *counts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array([block] * len(filled), pa.int32()), pa.array([pairs] * len(filled)),
             *(pa.array((packed(x[part]) for part in filled), pa.binary()) for x in split)],
            ["part", "block", "pairs", "keys", "rest", "tuned"])


def _counted(parts: int):
    """Rows come sorted by block, so that only one is held at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, folds, last = [], [], None
        for batch in small_batches(batches):
            for words, where, block in zip(word_hashes(batch.column("text")), *(batch.column(c).to_pylist() for c in ("fold", "block")), strict=True):
                if block != last and texts:
                    yield from small_batches(_cells(last, texts, folds, parts))
                    texts, folds = [], []
                last = block
                texts.append(words)
                folds.append(where)
        if texts:
            yield from small_batches(_cells(last, texts, folds, parts))

    return count


def _answer(cells: pa.Table) -> pa.Table:
    """Add up one range of hashes over all blocks, and tell each block the sums for its own, in their order."""
    rows = []
    for pairs in (False, True):
        mine = cells.filter(pc.equal(cells["pairs"], pairs)).to_pylist()
        if not mine:
            continue
        keys = [unpacked(r["keys"]) for r in mine]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        first = _firsts(keys[order])
        uses = np.diff(first, append=len(keys))
        rest, tuned = (np.concatenate([unpacked(r[c], np.int32) for r in mine]) for c in ("rest", "tuned"))
        all_rest, total = (np.add.reduceat(x[order], first, dtype=np.int64) for x in (rest, rest + tuned))
        if not pairs:
            rows.append((-1, -1, False, False, b"", int(all_rest.sum()), int((all_rest > 0).sum()), int(total.sum()), int((total > 0).sum())))
        told = np.empty((2, len(keys)), np.uint32)
        told[0, order], told[1, order] = np.repeat(total, uses), np.repeat(all_rest, uses)
        for row, t, r, tune in zip(mine, *(np.split(x, ends) for x in (*told, tuned > 0)), strict=True):
            rows.append((row["block"], row["part"], False, pairs, packed(t), *[None] * 4))
            if tune.any():
                rows.append((row["block"], row["part"], True, pairs, packed(r[tune]), *[None] * 4))
    columns = list(zip(*rows, strict=True)) or [[]] * 9
    kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.binary(), *[pa.int64()] * 4]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["block", "part", "tuning", "pairs", "counts", "rest_total", "rest_kinds", "total", "kinds"])


def _corpus_counts(texts: list[np.ndarray], pairs: bool, replies: pa.Table) -> np.ndarray:
    """For every token or pair of a block's texts, in their order, what the corpus counts say of it."""
    keys = _hashes(texts, pairs, [0] * len(texts))
    order = np.argsort(keys)
    first = _firsts(keys[order])
    mine = replies.filter(pc.equal(replies["pairs"], pairs)).sort_by("part")
    told = np.concatenate([np.zeros(0, np.uint32), *(unpacked(x.as_buffer(), np.uint32) for x in mine["counts"])])
    if len(told) != len(first):
        raise ValueError("the documents were not the same when they were read again")
    counts = np.empty(len(keys), np.uint32)
    counts[order] = np.repeat(told, np.diff(first, append=len(keys)))
    return counts


def estimates(documents: pa.Table, replies: pa.Table, learned: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text and each of its tokens: its count, the count of the token before it, and that of the pair.

    Counts are without the tuning part while tuning, of all training texts after.
    """
    texts = [words for chunk in documents["text"].chunks for words in word_hashes(chunk)]
    singles, both = (_corpus_counts(texts, pairs, replies) for pairs in (False, True))
    at = 0
    for end in np.cumsum([len(words) + 1 for words in texts]).tolist():
        count = singles[at:end].astype(np.float64)
        yield count, np.append(float(learned), count[:-1]), both[at:end].astype(np.float64)
        at = end


def bucket(before: np.ndarray) -> np.ndarray:
    """Contexts of like frequency: unseen, once, twice and three times, and so on by powers of two."""
    return np.minimum(np.log2(before + 1).astype(np.int64), BUCKETS - 1)


def level(p: np.ndarray) -> np.ndarray:
    """A probability in steps of a quarter power of two; 0 stays 0."""
    return np.where(p > 0, np.round(-np.log2(np.maximum(p, 1e-30)) * _STEPS) + 1, 0).astype(np.int64)


def probability(level: int) -> float:
    return 2.0 ** (-(level - 1) / _STEPS) if level else 0.0


def mixture_weights(rows: list[tuple[int, float, float, int]], uniform: float, rounds: int = 200) -> np.ndarray:
    """(BUCKETS, 3) weights of pair, word and uniform estimates, by expectation-maximisation.

    ``rows``: bucket, pair estimate, word estimate, and how many tokens had them.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    if not rows:
        return weights
    where, pair, word, n = (np.array(x) for x in zip(*rows, strict=True))
    likelihood = np.stack([pair, word, np.full(len(n), uniform)], axis=1)
    for _ in range(rounds):
        share = likelihood * weights[where]
        share *= (n / share.sum(axis=1))[:, None]
        new = np.stack([np.bincount(where, share[:, i], BUCKETS) for i in range(3)], axis=1) + 1e-3 * weights
        new /= new.sum(axis=1, keepdims=True)
        done = np.abs(new - weights).max() < 1e-6
        weights = new
        if done:
            break
    return weights


def _tuning_counts(total: int, learned: int):
    def tune(documents: pa.Table, replies: pa.Table) -> pa.Table:
        codes = [np.zeros(0, np.int64)]
        for count, before, both in estimates(documents, replies, learned):
            codes.append((bucket(before) * 1024 + level(both / np.maximum(before, 1))) * 1024 + level(count / max(total, 1)))
        code, n = np.unique(np.concatenate(codes), return_counts=True)
        return pa.table({"code": code, "n": n})

    return tune


def _scores(weights: np.ndarray, total: int, kinds: int, learned: int):
    def score(documents: pa.Table, replies: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        for count, before, both in estimates(documents, replies, learned):
            w = weights[bucket(before)]
            p = w[:, 0] * both / np.maximum(before, 1) + w[:, 1] * count / max(total, 1) + w[:, 2] / (kinds + 1)
            for column, value in zip(out, (len(count), int((count > 0).sum()), np.log10((count + 1) / (total + kinds + 1)).sum(),
                                           np.log10(p).sum()), strict=True):
                column.append(value)
        return pa.table([documents["doc_id"], documents["fold"], pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                         pa.array(out[2], pa.float64()), pa.array(out[3], pa.float64())],
                        ["doc_id", "fold", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    Scores are log10 probabilities of the whole text, its end included:
    base_score by single words with one added to each count, score by the
    interpolated model. Documents of the held-out fold are scored but never
    learned from. Needs doc_id and text; further columns are ignored.
    Repeated rows each count and get a row. A null or empty text is just an
    end. An empty table gives no rows.

    ``documents`` must read the same when read again, part by part, as stored
    tables do.
    """
    parts = max(1, documents.rdd.getNumPartitions())
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(1, round(size / parts / BLOCK_BYTES))
    block = F.spark_partition_id() * shares + F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares)).cast("int")
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"), fold(F.col("doc_id"), FOLDS).cast("int").alias("fold"),
                             block.alias("block"))
    parts *= shares
    replies = written(
        texts.select("text", "fold", "block").sortWithinPartitions("block").mapInArrow(_counted(parts), _CELL).groupBy("part").applyInArrow(_answer, _REPLY), "counts")
    totals = replies.where("block = -1").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("rest_total", "rest_kinds", "total", "kinds")]).first()
    by_fold = dict(texts.groupBy("fold").count().collect())
    learned = sum(n for where, n in by_fold.items() if where != HELD_OUT)
    for_blocks = replies.where("block >= 0").select("block", "part", "tuning", "pairs", "counts")

    tuned = texts.where(F.col("fold") == TUNING).groupBy("block").cogroup(for_blocks.where("tuning").groupBy("block")).applyInArrow(
        _tuning_counts(totals[0], learned - by_fold.get(TUNING, 0)), "code long, n long").groupBy("code").agg(F.sum("n")).collect()
    weights = mixture_weights([(code >> 20, probability(code >> 10 & 1023), probability(code & 1023), n) for code, n in tuned],
                              1 / (totals[1] + 1))

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = texts.groupBy("block").cogroup(for_blocks.where("not tuning").groupBy("block")).applyInArrow(
        _scores(weights, totals[2], totals[3], learned),
        f"doc_id {kind}, fold int, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", (F.col("fold") == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                         F.lit(totals[2]).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read(spark, tables_dir, "documents"))
