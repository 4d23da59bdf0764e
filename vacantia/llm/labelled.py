"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """(doc_id, text, label): about ``rows`` labelled documents outside the held-out fold, or all if there are fewer.

    Which ones is up to a hash of the id. Null labels and ids don't count; of
    repeated labels of one id the greatest holds. ``rows`` bounds the chosen
    ids, so they are sent to the documents rather than the texts to them.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out)).groupBy(
        "doc_id").agg(F.max(label).cast("double").alias("label"))
    share = rows / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
