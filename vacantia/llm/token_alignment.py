"""Aligns the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. An offset where a token of each
ends is a cut, and between two cuts lies a group of tokens that belong
together. The cuts are found by divide and conquer: look for a common end
near the middle of an interval, going outwards and searching the other
sequence by bisection, then go on in both halves. An interval without a
common end inside is a group. All intervals of a batch of texts are treated
at once.

Two tokens that end at one cut are linked. How often two ids are linked in
the whole corpus tells which token of the one vocabulary stands for a token
of the other. One of two linked tokens is always an ending of the other, so
the number of linked id pairs is at most the sum of all token lengths of
both vocabularies, whatever the size of the corpus: their counts fit on one
machine.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vacantia.llm.byte_pairs import PIECES
from vacantia.llm.tables import read, written

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text that are aligned together.
_CHUNK = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def merge_ranks(vocabulary: str) -> dict[bytes, int] | None:
    """Token bytes to id, if ids alone tell which merge goes first; None for vocabularies of another kind."""
    data = json.loads(vocabulary)
    model, splitter = data["model"], data["pre_tokenizer"] or {}
    joined = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
    plain = data["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    if not plain or model.get("ignore_merges") or [model["vocab"][x] for x in joined] != [*range(256, 256 + len(joined))]:
        return None
    letters = byte_letters()
    return {bytes(map(letters.__getitem__, x)): i for x, i in model["vocab"].items() if i < 256 + len(joined)}


class Pair:
    """Both tokenizers with the bytes of their tokens; made once in each task."""

    def __init__(self, first: str, second: bytes):
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        ranks = merge_ranks(first)
        self.quick = ranks and tiktoken.Encoding("first", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        letters = byte_letters()
        named = {i: token for token, i in self.first.get_vocab(with_added_tokens=True).items()}
        self.bytes_a = [bytes(letters.get(c, 0x3F) for c in named.get(i, "")) for i in range(max(named) + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        size = self.width = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)]

    def _first_ids(self, text: str) -> np.ndarray:
        """Ids by the first vocabulary; by its own library where the quicker one gives up, as on a million spaces."""
        if self.quick:
            try:
                return self.quick.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass
        return np.array(self.first.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text by both; none where the texts can't be had back from them."""
        out = []
        for text, second in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            raw, first = b" " + text.encode(), self._first_ids(" " + text)
            same = text and raw == b"".join(map(self.bytes_a.__getitem__, first.tolist())) == b"".join(
                map(self.bytes_b.__getitem__, second))
            out.append((first, np.array(second, np.uint32)) if same else (first[:0], first[:0]))
        return out


def common_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Indexes in ``a`` of the ends that ``b`` has too, found from the middle of each interval [low, high) of ``a``.

    ``a`` and ``b`` are sorted; ``b`` isn't empty.
    """
    found = []
    while len(low):
        middle, size = (low + high) // 2, high - low
        cut, looking, step = np.full(len(low), -1), np.flatnonzero(size > 0), 0
        while len(looking):
            at = middle[looking] + (step // 2 + 1 if step % 2 else -(step // 2))
            inside = (at >= low[looking]) & (at < high[looking])
            ends = a[np.where(inside, at, 0)]
            hit = inside & (b[np.minimum(np.searchsorted(b, ends), len(b) - 1)] == ends)
            cut[looking[hit]] = at[hit]
            step += 1
            looking = looking[~hit & (step <= size[looking])]
        split = cut >= 0
        found.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def align(pair: Pair, encoded: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
    """For each text: tokens of both, groups, digest of the groups, and the linked ids as first * width + second."""
    counts = np.array([[len(a), len(b)] for a, b in encoded]).reshape(-1, 2)
    ids = [np.concatenate([both[side] for both in encoded]).astype(np.int64) for side in (0, 1)]
    if not len(ids[0]):
        yield from ((0, 0, 0, "", np.zeros(0, np.int64)) for _ in encoded)
        return
    ends = [np.cumsum(sizes[x]) for sizes, x in zip(pair.sizes, ids, strict=True)]
    bounds = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
    cut_a = common_ends(*ends, bounds[:-1, 0], bounds[1:, 0])
    cut_b = np.searchsorted(ends[1], ends[0][cut_a])
    links = ids[0][cut_a] * pair.width + ids[1][cut_b]

    # In the digest a group's first tokens stand before its second ones, each id with the mark that follows it.
    marked = [x.copy() for x in ids]
    marked[0][cut_a] += pair.width
    marked[1][cut_b] += 2 * pair.width
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    group_a, group_b = (np.cumsum(np.bincount(cut + 1, minlength=len(x) + 1))[:-1] for cut, x in ((cut_a, ids[0]), (cut_b, ids[1])))
    before = np.concatenate([[0], cut_b + 1])
    order[np.arange(len(group_a)) + before[group_a]] = marked[0]
    order[np.arange(len(group_b)) + cut_a[group_b] + 1] = marked[1]
    marks = order.tolist()
    groups = np.searchsorted(cut_a, bounds[:, 0])
    for i, (n_a, n_b) in enumerate(counts.tolist()):
        start = int(bounds[i].sum())
        text = b"".join(map(pair.written.__getitem__, marks[start:start + n_a + n_b]))[:-1]
        yield (n_a, n_b, int(groups[i + 1] - groups[i]), hashlib.sha256(text).hexdigest() if text else "", links[groups[i]:groups[i + 1]])


def _chunks(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in runs of about a megabyte; null as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _aligned(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = Pair(*files.value)
        for batch in batches:
            at = 0
            for texts in _chunks(batch.column("text").to_pylist()):
                rows = list(zip(*align(pair, pair.encode(texts)), strict=True))
                made = [pa.array(x, kind) for x, kind in zip(rows, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), *made, pa.array([x.tobytes() for x in rows[4]], pa.binary())],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
                at += len(texts)

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each linked pair in one part of the table."""
    links, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, held = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), np.int64), return_counts=True)
        links, at = np.unique(np.concatenate([links, new]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n, held]), len(links)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], ["link", "n"])


def _rated(counts):
    """Adds up the corpus counts of each text's links, and those that are the most frequent of their second id."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = counts.value
        for batch in batches:
            each = [np.searchsorted(known, np.frombuffer(x, np.int64)) for x in batch.column("links").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["links"]).columns, pa.array([int(best[x].sum()) for x in each], pa.int64()),
                 pa.array([int(n[x].sum()) for x in each], pa.int64())],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"])

    return rate


def align_texts(documents: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    ``first_file`` is a byte-level vocabulary that encodes a space and the
    text, ``second_file`` a piece vocabulary that adds that space itself.
    Each group is linked by its two last tokens. ``n_best`` counts the links
    that no other link of the same second id exceeds in the corpus,
    ``count_sum`` adds up the corpus counts of all links of the text. The
    digest is of ``a1,a2|b1;a3|b2,b3``: ids of both sides, group by group.

    Needs doc_id and text; further columns are ignored. A null or empty text,
    and one that either side doesn't give back byte for byte, has no tokens,
    zeros and an empty digest. Repeated rows each count and get a row. An
    empty table gives no rows.
    """
    spark = documents.sparkSession
    with open(first_file, encoding="utf-8") as one, open(second_file, "rb") as other:
        files = spark.sparkContext.broadcast((one.read(), other.read()))
    kind = documents.schema["doc_id"].dataType.simpleString()
    whole = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"
    aligned = written(documents.select("doc_id", "text").mapInArrow(_aligned(files), f"{whole}, links binary"), "alignments")

    found = aligned.select("links").mapInArrow(_counted, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    found = found.sort_values("link")
    links, n = found["link"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    second = links % max(Pair(*files.value).width, 1)
    most = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(most, second, n)
    counts = spark.sparkContext.broadcast((links, n, n == most[second]))
    return aligned.mapInArrow(_rated(counts), f"{whole}, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of two public vocabularies over all documents; their files lie in ``tokenizer_dir`` or TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_texts(read(spark, tables_dir, "documents"), os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE))
