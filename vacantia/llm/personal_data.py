"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

Email addresses, IP addresses, card numbers and phone numbers follow from
patterns and checks alone. Credentials have no fixed form, and nobody has
labelled any. So several labelers (a pattern, a word list, the context, the
shape) vote on every word that may be one. Expectation-maximisation
estimates from all votes how reliable each labeler is, and a span classifier
trained on the resulting probabilities decides.

All work on texts is done by column functions. Votes and features are
counted by combination before they reach the driver: at most a few thousand
rows, whatever the size of the table.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.tables import bound, read

KINDS = ("email", "ip", "card", "phone")

# Repeats are possessive and starts are tied to the edge of a run, which finds
# the same matches without going back over long runs.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

CREDENTIAL_WORDS = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "auth", "credential", "passphrase")
_NAMES = "|".join(CREDENTIAL_WORDS)
_NAMED = rf"(?:{_NAMES})[=:]"
_SOLID, _OPENING = r"[^\s\"']", r"[(\[{<,;]"
#: A run up to white space or a quote that may be a credential: one with a credential word and sign in it or before its quote,
#: or an optional name and sign and a value with a digit. Starts are tied to the edge of the run, after a few opening marks.
CREDENTIAL = (
    rf"(?<![^\s\"'(\[{{<,;])(?:(?<!{_SOLID})(?!{_OPENING}{{1,8}}(?!{_OPENING}))|(?<=(?:^|[\s\"']){_OPENING}{{1,8}})(?!{_OPENING}))"
    rf"(?:(?=[^\s\"'=:]*+[=:])(?={_SOLID}*?(?i:{_NAMED}){_SOLID}){_SOLID}++|(?<=[\"'])(?<=(?i:{_NAMES})[\"']?\s?[=:]\s?[\"']){_SOLID}++"
    rf"|(?:[A-Za-z_]{{2,24}}[=:])?+(?={_SOLID}*[0-9]){_SOLID}{{6,}}+)")
LABELERS = ("pattern", "words", "context", "shape")
THRESHOLD = 0.5
_CONTEXT = 24


def matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, found>> of all matches, in code points, end exclusive."""
    def place(gaps_hits: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.expr("array()").cast(
            "array<struct<start:int,end:int,found:string>>").alias("spans"))

        def step(acc: Column, x: Column) -> Column:
            start = acc["at"] + x["gap"]
            end = start + F.length(x["found"])
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(F.struct(
                start.alias("start"), end.alias("end"), x["found"].alias("found")))).alias("spans"))

        return F.aggregate(gaps_hits, begin, step, lambda acc: acc["spans"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bound(found, lambda hits: F.when(F.size(hits) > 0, place(F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits,
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("found"))))))


def _span(kind: str, x: Column) -> Column:
    return F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind) if kind in KINDS else len(KINDS)).alias("rank"),
                    F.lit(kind).alias("kind"), x["end"].alias("end"))


def pattern_spans(text: Column) -> Column:
    """Email, IP, card and phone spans that pass their checks, by start, then kind."""
    def digits(x: Column) -> Column:
        return F.regexp_replace(x["found"], "[^0-9]", "")

    checks = {
        "email": (EMAIL, text.contains("@"), lambda x: F.lit(True)),
        "ip": (IP, text.rlike("[0-9]\\.[0-9]"), lambda x: F.forall(
            F.split(x["found"], r"\."), lambda part: part.try_cast("double") <= 255)),
        "card": (CARD, text.rlike("[0-9][ -]?[0-9][ -]?[0-9]"), lambda x: F.call_function("luhn_check", digits(x))),
        "phone": (PHONE, text.contains("+"), lambda x: F.length(digits(x)).between(9, 15)),
    }
    none = F.expr("array()").cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = [F.when(may, F.coalesce(F.transform(F.filter(matches(text, pattern), holds), partial(_span, kind)), none))
             .otherwise(none) for kind, (pattern, may, holds) in checks.items()]
    return F.array_sort(F.concat(*found))


def _candidates(text: Column, base: Column) -> Column:
    """Words that may be credentials, each with its votes and features.

    One that overlaps a span in ``base`` counts only if a credential word names it.
    Votes are 1 for, 0 against, null for no opinion.
    """
    def describe(x: Column) -> Column:
        low = F.lower(x["found"])
        value = F.regexp_replace(x["found"], "^[A-Za-z_]{2,24}[=:]", "")
        before = F.lower(F.substring(text, F.greatest(x["start"] - (_CONTEXT - 1), F.lit(1)), F.least(x["start"], F.lit(_CONTEXT))))
        mixed = value.rlike("[A-Za-z]") & value.rlike("[0-9]")
        named = low.rlike(_NAMED)
        plain = ~value.rlike(r"\p{L}")
        shares = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.greatest(F.length(value), F.lit(1))
        return F.struct(
            x["start"].alias("start"), x["end"].alias("end"),
            F.array(F.when(value.rlike("^[A-Za-z0-9+/_-]{12,}$") & mixed, 1).otherwise(0),
                    F.when(named, 1).when(~x["found"].rlike("[=:]"), 0),
                    F.when(before.rlike(f"({_NAMES}|login|key)\\W*$"), 1).when(low.rlike("^[a-z_]+[=:]"), 1).otherwise(0),
                    F.when(plain, 0).when(F.length(value) >= 12, 1)).alias("votes"),
            F.array(named.cast("int"), mixed.cast("int"), plain.cast("int"), x["found"].rlike("[=:]").cast("int"),
                    F.least(F.length(value) / 6, F.lit(4)).cast("int"), F.least(shares * 4, F.lit(3)).cast("int"),
                    before.rlike(f"({_NAMES}|login|key)\\W*$").cast("int")).alias("features"))

    apart = F.filter(matches(text, CREDENTIAL), lambda x: ~F.exists(
        base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])) | F.lower(x["found"]).rlike(_NAMED))
    return F.when(text.rlike(rf"[0-9]|(?i:{_NAMES})[\"']?\s?[=:]"), F.transform(apart, describe))


def labeler_reliability(votes: list[tuple[tuple, int]], rounds: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """Share of true candidates, and each labeler's rates of voting right on true and on false ones.

    ``votes`` holds combinations with their counts. Labelers start out as
    right more often than not, which settles which side is which.
    """
    prior, rates = 0.3, [(0.8, 0.8) for _ in LABELERS]
    for _ in range(rounds):
        sums = [[1.6, 2.0, 1.6, 2.0] for _ in LABELERS]
        positive = total = 1e-9
        for combination, count in votes:
            p = truth(combination, prior, rates)
            positive, total = positive + p * count, total + count
            for s, vote in zip(sums, combination, strict=True):
                if vote is not None:
                    s[0] += p * count * vote
                    s[1] += p * count
                    s[2] += (1 - p) * count * (1 - vote)
                    s[3] += (1 - p) * count
        new = [(s[0] / s[1], s[2] / s[3]) for s in sums]
        moved = max(abs(a - b) for x, y in zip(new, rates, strict=True) for a, b in zip(x, y, strict=True))
        prior, rates = min(max(positive / total, 1e-4), 1 - 1e-4), new
        if moved < 1e-7:
            break
    return prior, rates


def truth(combination: tuple, prior: float, rates: list[tuple[float, float]]) -> float:
    """Probability that a candidate with these votes is a credential."""
    odds = math.log(prior / (1 - prior))
    for vote, (right, wrong) in zip(combination, rates, strict=True):
        if vote is not None:
            odds += math.log(right / (1 - wrong)) if vote else math.log((1 - right) / wrong)
    return 1 / (1 + math.exp(-max(min(odds, 500), -500)))


def train_span_classifier(rows: list[tuple[tuple, float, int]], rounds: int = 400) -> list[float]:
    """Weights of a logistic regression, constant first, on features with soft labels and counts."""
    width = len(rows[0][0]) + 1 if rows else 1
    weights, total = [0.0] * width, sum(n for *_, n in rows) or 1
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for features, label, count in rows:
            x = (1, *features)
            p = 1 / (1 + math.exp(-max(min(sum(a * b for a, b in zip(weights, x, strict=True)), 500), -500)))
            for i, value in enumerate(x):
                slope[i] += (p - label) * value * count / total
        weights = [w - 0.5 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def train(documents: DataFrame) -> list[float]:
    """Learn the credential classifier from the votes on all candidates of ``documents``; no labels are needed."""
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(F.explode(bound(pattern_spans(text), lambda base: _candidates(text, base))).alias("c")).groupBy(
        "c.votes", "c.features").count().collect()
    by_votes: dict[tuple, int] = {}
    for row in counted:
        by_votes[tuple(row["votes"])] = by_votes.get(tuple(row["votes"]), 0) + row["count"]
    prior, rates = labeler_reliability(sorted(by_votes.items(), key=str))
    return train_span_classifier(sorted(
        (tuple(row["features"]), truth(tuple(row["votes"]), prior, rates), row["count"]) for row in counted))


def find_personal_data(documents: DataFrame, weights: list[float] | None = None) -> DataFrame:
    """``documents`` with a column spans: array<struct<start, rank, kind, end>>, by start, then kind.

    Kinds are email, ip, card, phone and credential. Offsets count code
    points, the end is exclusive. ``documents`` needs a column text; all
    columns are kept, but for an old one named spans. A null or empty text
    has no spans. Trains on the same documents when given no weights.
    """
    weights = weights or train(documents)
    text = F.coalesce("text", F.lit(""))

    def score(x: Column) -> Column:
        return sum((x["features"][i] * w for i, w in enumerate(weights[1:])), F.lit(weights[0]))

    def with_credentials(base: Column) -> Column:
        if len(weights) == 1:
            return base
        threshold = math.log(THRESHOLD / (1 - THRESHOLD))
        more = F.transform(F.filter(_candidates(text, base), lambda x: score(x) > threshold), lambda x: _span("credential", x))
        return bound(more, lambda found: F.when(F.size(found) > 0, F.array_sort(F.concat(base, found))).otherwise(base))

    return documents.withColumn("spans", bound(pattern_spans(text), with_credentials))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; a span that overlaps an earlier one goes with it."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        return F.when(x["start"] < acc["at"], F.struct(F.greatest(acc["at"], x["end"]).alias("at"), acc["out"].alias("out"))).otherwise(
            F.struct(x["end"].alias("at"), F.concat(acc["out"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]),
                                                    F.lit("<"), x["kind"], F.lit(">")).alias("out")))

    done = F.aggregate(spans, begin, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda x: x["kind"] == kind)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(read(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda x: x["rank"] < len(KINDS))
    return found.select(
        "doc_id", *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
