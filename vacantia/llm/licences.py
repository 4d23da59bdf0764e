"""Licence scan by canonical digests.

A text and each of its lines are brought to one canonical form, hashed, and
looked up among the digests of known licences and notices. Wording must
agree as a whole; case, punctuation, line breaks, title lines, copyright
lines and equivalent spellings don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.licence_texts import LICENCES, SPELLINGS, TITLES
from vacantia.llm.tables import read
from vacantia.operators.joins import bounded_broadcast

#: A line that states who holds the copyright since when. Forms that licences ask to fill in amid a sentence are wording.
COPYRIGHT_LINE = (r"^\W*(?!copyright\W*\(c\)\W*(?:_|(?:year|19yy)\W*(?:name\b|your\b|$)|$))"
                  r"(?:copyright\W*?(?:\(c\)|©|&copy;|[0-9]{4}|yyyy)|©|\(c\)\W*[0-9]{4})")


def _spelled(text: Column, spellings: list[tuple[str, str]]) -> Column:
    for found, looked_up in spellings:
        text = F.replace(text, F.lit(found), F.lit(looked_up))
    return text


def canonical_line(line: Column) -> Column:
    """Lower-case words with single spaces and one spelling; blank for a copyright line."""
    low = F.lower(line)
    words = F.trim(F.regexp_replace(low, r"[^\p{L}\p{N}]+", " "))
    return _spelled(F.when(low.rlike(COPYRIGHT_LINE), F.lit("")).otherwise(words), SPELLINGS)


def canonical_lines(text: Column) -> Column:
    """Canonical form of every line that has one."""
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"\R"), canonical_line), lambda x: x != "")


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one text, from the first that isn't a title on; all lines when there are only titles."""
    first = F.get(F.filter(lines, lambda x: ~x.isin(TITLES)), F.lit(0))
    body = F.slice(lines, F.coalesce(F.array_position(lines, first), F.lit(1)).cast("int"), F.size(lines))
    return _spelled(F.array_join(body, " "), [pair for pair in SPELLINGS if " " in pair[0]])


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def known_digests(texts: DataFrame) -> DataFrame:
    """(digest, licence) for a table of licence texts with columns licence and text."""
    return texts.select(digest(canonical_text(canonical_lines(F.col("text")))).alias("digest"), "licence").groupBy(
        "digest").agg(F.min("licence").alias("licence"))


def scan_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, text_digest, text_licence, licences) of every document.

    text_licence names the licence that the whole text is, licences those
    that the text or one of its lines states, in order. Needs doc_id and
    text; further columns are ignored. Repeated rows each get a row. Null,
    empty and blank texts state nothing. ``known`` comes from
    ``known_digests``; it is broadcast up to a checked number of rows.
    """
    lines = documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                             canonical_lines(F.col("text")).alias("lines"))
    units = lines.select("doc_id", "row", digest(canonical_text(F.col("lines"))).alias("text_digest"), "lines").select(
        "doc_id", "row", "text_digest",
        F.explode(F.concat(F.array("text_digest"), F.array_distinct(F.transform("lines", digest)))).alias("digest"))
    found = units.join(bounded_broadcast(known), "digest", "left")
    return found.groupBy("row", "doc_id", "text_digest").agg(
        F.max(F.when(F.col("digest") == F.col("text_digest"), F.col("licence"))).alias("text_licence"),
        F.sort_array(F.collect_set("licence")).alias("licences")).drop("row")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the documents state, among well-known texts and notices."""
    known = known_digests(spark.createDataFrame(LICENCES, "licence string, text string"))
    return scan_licences(read(spark, tables_dir, "documents"), known)
