"""Text quality by nearest labelled neighbours in a latent-semantic space.

A text's terms are its words, hashed, and its character patterns, such as
capital-capital-mark. Weighted counts of these are projected onto the main
directions of a bounded sample of labelled documents. Each document is then
compared with all labelled vectors, block by block, and the most similar
vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.labelled import fold, training_rows
from vacantia.llm.tables import read
from vacantia.llm.words import word_hashes

#: Labelled rows that are broadcast, at most (about): 48 numbers of 4 bytes each.
TRAINING_ROWS = 4_000
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
NEIGHBOURS = 15
DIMENSIONS = 48
BLOCK = 512
#: Words among which repeats are counted; one length for all texts, as longer runs of words repeat more.
WINDOW = 200

# Character classes: space, lower, upper, digit, beyond ASCII, and marks by themselves.
_CLASS = np.full(256, 4, np.int64)
_CLASS[:33] = 0
_CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_MARKS = "!?.,*#$%&|-_"
_CLASS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 5
_CLASS[[ord(c) for c in _MARKS]] = 6 + np.arange(len(_MARKS))
_CLASSES = 6 + len(_MARKS)
_PATTERNS = _CLASSES ** 2 * 3
_WORDS = 1024
TERMS = _PATTERNS + _WORDS + 8


def repeated_share(words: np.ndarray) -> float:
    """Share of words that repeat another of their window, over all consecutive windows; the last one ends with the text."""
    size = min(len(words), WINDOW)
    starts = np.minimum(np.arange(0, len(words), size), len(words) - size)
    windows = np.sort(words[starts[:, None] + np.arange(size)], axis=1)
    return np.count_nonzero(windows[:, 1:] == windows[:, :-1]) / windows.size


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Share of each term in each text, damped. The last terms count repeats of the word just before, and of any word."""
    for text, words in zip(texts, word_hashes(texts), strict=True):
        out = np.zeros(TERMS, np.float32)
        raw = np.frombuffer(text.as_py() or b"", np.uint8)
        if len(raw) > 2:
            kinds = _CLASS[raw]
            pairs = (kinds[:-2] * _CLASSES + kinds[1:-1]) * 3 + np.minimum(kinds[2:], 2)
            out[:_PATTERNS] = np.bincount(pairs, minlength=_PATTERNS) / len(raw)
        if len(words):
            out[_PATTERNS:_PATTERNS + _WORDS] = np.bincount((words >> np.uint64(54)).astype(np.int64), minlength=_WORDS) / len(words)
            again = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0
            out[-8:-4], out[-4:] = again, repeated_share(words)
        yield np.sqrt(out)


def _documents_with_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for counts in term_counts(batch.column("text")):
            held += counts > 0
            rows += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, TERMS)), pa.array(np.concatenate(([rows], held)))], ["term", "held"])


def term_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each term, over all documents."""
    counts = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        _documents_with_term, "term long, held long").groupBy("term").agg(F.sum("held")).collect()
    held = np.zeros(TERMS + 1)
    for term, n in counts:
        held[term + 1] = n
    return (np.log((held[0] + 1) / (held[1:] + 1)) + 0.3).astype(np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def main_directions(x: np.ndarray, dimensions: int, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors of ``x``, by subspace iteration."""
    found = np.random.default_rng(5).standard_normal((x.shape[1], dimensions)).astype(np.float32)
    for _ in range(rounds):
        found, _ = np.linalg.qr(x.T @ (x @ found))
    return found.astype(np.float32)


def fit(rows: DataFrame, weights: np.ndarray) -> dict[str, np.ndarray]:
    """The projection and the labelled vectors, from rows with text and label (1 good, 0 poor)."""
    table = rows.select(F.col("text").cast("binary").alias("text"), "label").toArrow()
    texts = pa.chunked_array(table["text"].chunks, pa.binary()).combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    x = unit_rows(np.stack([*term_counts(texts), np.zeros(TERMS, np.float32)]) * weights)[:-1]
    directions = main_directions(x, DIMENSIONS) if len(x) else np.zeros((TERMS, DIMENSIONS), np.float32)
    return {"labels": table["label"].to_numpy().astype(np.float32), "weights": weights, "directions": directions,
            "vectors": unit_rows(x @ directions)}


def vote(model: dict[str, np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Similarity-weighted share of good labels among the nearest labelled vectors; 0.5 without any."""
    labels = model["labels"]
    if not len(labels):
        return np.full(len(counts), 0.5)
    near = unit_rows(unit_rows(counts * model["weights"]) @ model["directions"]) @ model["vectors"].T
    k = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-3) ** 8
    return np.clip((weight * labels[best]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def quality_scores(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, score) of each row, 0 poor and 1 good.

    Needs doc_id and text; further columns are ignored. Null and empty texts
    are scored as texts without terms. Repeated rows each get the same score,
    an empty table gives no rows, and a model without labelled rows gives
    every text 0.5. Of neighbours that are equally near at the edge of the
    vote, any may be counted.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                votes = vote(shared.value, np.stack(list(term_counts(part.column("text")))))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(votes.astype(np.float64))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; good from a score of 0.3 on."""
    documents = read(spark, tables_dir, "documents")
    rows = training_rows(documents, read(spark, tables_dir, "labels"), "quality", FOLDS, HELD_OUT, TRAINING_ROWS)
    scored = quality_scores(documents, fit(rows, term_weights(documents)))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
