"""From raw documents to training tokens, in five stages.

Each stage gets what the one before it kept, as a stored table, and returns
documents with the same columns; the last returns tokens.

Documents need doc_id and text. Further columns pass through whatever their
names are, but for n_chars, which follows the text. Null and empty texts are
scored as texts without words, are copies of nothing, and end without tokens.
Of rows with equal doc_id and text one stays. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.byte_pairs import default_rank_file, encode_texts
from vacantia.llm.contamination import without_items
from vacantia.llm.jaccard_join import without_near_copies
from vacantia.llm.personal_data import find_personal_data, masked
from vacantia.llm.tables import read, written
from vacantia.llm.toxicity import toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic; the scorer learns from the labels table."""
    return toxicity_model(docs, read(spark, sf_dir, "labels")).harmless(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_items(docs, read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    rest = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")])
    found = find_personal_data(docs.select("text", rest.alias("row"))).select("row", masked(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the number of bytes that they decode to."""
    return encode_texts(docs, default_rank_file()).select(
        "doc_id", "n_tokens", "ids", F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage starts."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
