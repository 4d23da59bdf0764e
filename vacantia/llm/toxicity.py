"""Toxicity scores by boosted trees over a few dense features of a text.

The features are rates: words of a learned lexicon, how many of them stand
near a second-person word, capitals, punctuation, and disguised words. A
monotone (isotonic) fit on rows that the trees haven't seen turns the trees'
output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.labelled import fold, training_rows
from vacantia.llm.tables import read, small_batches, written

#: Labelled rows that the model is fitted on, at most (about).
TRAINING_ROWS = 20_000
LEXICON_WORDS = 2_000
STEM = 5
FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
NEAR = 4
FEATURES = ("lexicon", "lexicon_hits", "near_second_person", "capitals", "exclamations", "punctuation", "disguised", "words")

#: Second-person words of English, French, German and Spanish.
SECOND_PERSON = frozenset(x.encode() for x in (
    "you your yours yourself u ur tu toi ton ta tes vous votre vos du dich dir dein deine deiner ihr euch euer "
    "tú ti te contigo usted ustedes vosotros").split())

_SEPARATE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_CAPITALS = bytes(range(65, 91))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_DISGUISED = re.compile(rb"[A-Za-z][0-9@$*#!|.]+[A-Za-z]")


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of letters; ASCII digits and marks separate."""
    return text.translate(_SEPARATE).split()


def features_of(text: bytes, lexicon: frozenset[bytes], stems: frozenset[bytes]) -> list[float]:
    words = words_of(text)
    hits = [i for i, w in enumerate(words) if w in lexicon or w[:STEM] in stems]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    size, n = max(1, len(text)), max(1, len(words))
    return [len(hits) / n, math.log1p(len(hits)), near / n, (len(text) - len(text.translate(None, _CAPITALS))) / size,
            text.count(b"!") / size, (len(text) - len(text.translate(None, _MARKS))) / size,
            len(_DISGUISED.findall(text)) / n, math.log1p(len(words))]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        terms, labels = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            words = set(words_of(text or b""))
            found = [*(b"=" + w for w in words), *{b"^" + w[:STEM] for w in words if len(w) > STEM}]
            terms += found
            labels += [label] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), pa.array(labels, pa.float64())], ["term", "label"])


def learn_lexicon(rows: DataFrame) -> tuple[frozenset[bytes], frozenset[bytes]]:
    """Words, and beginnings of longer words, that toxic rows use far more often than others."""
    total, toxic = rows.agg(F.count("*"), F.sum("label")).first()
    toxic = toxic or 0.0
    counts = rows.select(F.col("text").cast("binary").alias("text"), "label").mapInArrow(_terms, "term binary, label double")
    grouped = counts.groupBy("term").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
    rate = (F.col("bad") + 0.5) / (toxic + 1)
    odds = rate / ((F.col("n") - F.col("bad") + 0.5) / (total - toxic + 1))
    found = [bytes(r["term"]) for r in grouped.where((F.col("bad") >= F.greatest(F.lit(3.0), F.lit(toxic * 0.004))) & (odds > 12)).orderBy(
        F.desc(F.col("bad") * F.log(odds)), "term").limit(LEXICON_WORDS).collect()]
    return frozenset(x[1:] for x in found if x[:1] == b"="), frozenset(x[1:] for x in found if x[:1] == b"^")


def with_features(df: DataFrame, lexicon) -> DataFrame:
    """``df`` with the features, as one array column, in place of its text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = [features_of(x or b"", *lexicon) for x in batch.column("text").to_pylist()]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(values, pa.list_(pa.float64()))], [*rest.schema.names, "features"])

    df = df.withColumn("text", F.col("text").cast("binary"))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "text"]
    return df.mapInArrow(measure, ", ".join([*kept, "features array<double>"]))


class ToxicityModel:
    """Lexicon, trees and calibration, fitted on rows with text and label (0 or 1)."""

    def __init__(self, rows: DataFrame):
        self.lexicon = learn_lexicon(rows)
        ready = self._assembled(written(with_features(rows, self.lexicon), "toxicity-training").coalesce(2)).cache()
        part = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4))
        kinds = {r["label"] for r in ready.where(part != 0).select("label").distinct().collect()}
        self.trees = self.steps = None
        if len(kinds) == 2:
            self.trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=3, labelCol="label", featuresCol="vector").fit(
                ready.where(part != 0))
            unseen = self._raw(ready.where(part == 0))
            if not unseen.isEmpty():
                self.steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(unseen)
        self.constant = max(kinds, default=0.0)
        ready.unpersist()

    @staticmethod
    def _assembled(df: DataFrame) -> DataFrame:
        columns = [F.col("features")[i].alias(f"feature_{i}") for i in range(len(FEATURES))]
        return VectorAssembler(inputCols=[f"feature_{i}" for i in range(len(FEATURES))], outputCol="vector").transform(
            df.select("*", *columns))

    def _raw(self, df: DataFrame) -> DataFrame:
        return self.trees.transform(df).withColumn(
            "raw", vector_to_array("rawPrediction")[1]).drop("prediction")

    def score(self, documents: DataFrame) -> DataFrame:
        """(doc_id, score) of each row; 0 is harmless, 1 toxic.

        Needs doc_id and text; further columns are ignored. Null and empty
        texts are scored as texts without words. Repeated rows each get the
        same score, and an empty table gives no rows. A model fitted on one
        kind of label, or on no rows, gives every text that label, or 0.
        """
        return self._scored(with_features(documents.select("doc_id", "text"), self.lexicon), ["doc_id"])

    def harmless(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """The rows that score below ``threshold``, with all their columns."""
        whole = documents.select(F.struct(*documents.columns).alias("row"), "text")
        kept = self._scored(with_features(whole, self.lexicon), ["row"]).where(F.col("score") < threshold)
        return kept.select("row.*")

    def _scored(self, measured: DataFrame, columns: list[str]) -> DataFrame:
        if self.trees is None:
            return measured.select(*columns, F.lit(float(self.constant)).alias("score"))
        raw = self._raw(self._assembled(measured))
        if self.steps is None:
            return raw.select(*columns, vector_to_array("probability")[1].alias("score"))
        scored = self.steps.setPredictionCol("calibrated").transform(raw)
        return scored.select(*columns, F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded number of labelled documents outside the held-out fold."""
    rows = training_rows(documents, labels, "toxic", FOLDS, HELD_OUT, TRAINING_ROWS)
    return ToxicityModel(written(rows, "toxicity-labelled"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; predicted from a score of 0.7 on."""
    documents = read(spark, tables_dir, "documents")
    scored = toxicity_model(documents, read(spark, tables_dir, "labels")).score(documents)
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
