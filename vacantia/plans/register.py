"""Death-register audits: deliveries, lateness, duplicates and date quality.

The register arrives as monthly deliveries (``source_file``) stamped with
their arrival time (``received_at``, UTC). Calendar dates of arrival are
computed from the epoch, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import ISO_PATTERN, UNKNOWN_BIRTH, parse_iso, render_iso
from vacantia.functions.labels import count_if
from vacantia.functions.names import normalise, strip_spaces

REGISTER_COLUMNS = (
    "nom", "prenom", "sexe", "date_naissance", "lieu_naissance", "commune_naissance", "pays_naissance",
    "date_deces", "lieu_deces", "num_acte", "source_file", "received_at",
)
# A death record as the register identifies it across deliveries.
RECORD_KEY = ("nom", "prenom", "date_naissance", "lieu_deces", "num_acte")
# Columns that break ties between versions received at the same time.
TIE_BREAK = ("sexe", "lieu_naissance", "commune_naissance", "pays_naissance", "source_file")
LATE_AFTER_DAYS = 365


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def lag_days(date_col: str = "date_deces", received_col: str = "received_at") -> Column:
    """Days from the death date to the UTC arrival date; NULL when the date does not parse."""
    return F.datediff(utc_date(received_col), parse_iso(date_col)).cast("long")


def unknown_birth(c: str = "date_naissance") -> Column:
    return F.col(c).isNull() | (F.col(c) == UNKNOWN_BIRTH)


def death_month_counts(deaths: DataFrame) -> DataFrame:
    """Deaths per month of death: rows, and distinct records among them."""
    dated = deaths.withColumn("_d", parse_iso("date_deces")).where(F.col("_d").isNotNull())
    return dated.groupBy(F.date_format("_d", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*RECORD_KEY)).alias("records"),
    )


def late_death_declarations(deaths: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows delivered more than ``after_days`` days after the death."""
    return deaths.select("nom", "prenom", "date_deces", "source_file", lag_days().alias("lag_days")).where(
        F.col("lag_days") > after_days
    )


def delivery_summary(deaths: DataFrame) -> DataFrame:
    """One line per delivery: size, arrival span, late and unusable rows."""
    return deaths.groupBy("source_file").agg(*delivery_aggregates())


def delivery_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        count_if(lag_days() > LATE_AFTER_DAYS).alias("late_rows"),
        count_if(parse_iso("date_deces").isNull()).alias("no_death_date"),
        count_if(unknown_birth()).alias("unknown_birth"),
    ]


def death_register_duplicates(deaths: DataFrame) -> DataFrame:
    """Rows occurring at least twice with every column equal."""
    return (
        deaths.groupBy(*REGISTER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def latest_versions(deaths: DataFrame) -> DataFrame:
    """Latest version of each death record, with the number of rows seen.

    The latest version has the greatest ``received_at``, then the greatest
    ``date_deces`` text (NULL lowest), then the least tie-break tuple (NULLs
    lowest). Both steps are plain aggregations, so a record delivered very
    many times reduces map-side instead of gathering in one task:
    first per (record, arrival, death date) keep the least tie-break tuple,
    then per record keep the greatest (arrival, death date) and sum counts.
    The merge is associative, so merging deliveries one at a time, all at
    once, or after replaying one, gives the same table.
    """
    versions = deaths.groupBy(*RECORD_KEY, "received_at", "date_deces").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*TIE_BREAK)).alias("_tie")
    )
    return merge_versions(versions)


def merge_versions(versions: DataFrame) -> DataFrame:
    """Fold version rows (record key, arrival, death date, count, tie) per record."""
    best = versions.groupBy(*RECORD_KEY).agg(
        F.sum("_n").alias("deliveries"),
        F.max(F.struct("received_at", "date_deces", "_tie")).alias("_best"),
    )
    return best.select(
        "nom", "prenom", F.col("_best._tie.sexe").alias("sexe"), "date_naissance",
        *[F.col(f"_best._tie.{c}").alias(c) for c in ("lieu_naissance", "commune_naissance", "pays_naissance")],
        F.col("_best.date_deces").alias("date_deces"), "lieu_deces", "num_acte",
        F.col("_best._tie.source_file").alias("source_file"), F.col("_best.received_at").alias("received_at"),
        F.col("deliveries").cast("long").alias("deliveries"),
    )


def same_versions_once(versions: DataFrame) -> DataFrame:
    """Join rows of one record, arrival and death date that came in different batches: counts add up, the least tie stays."""
    return versions.groupBy(*RECORD_KEY, "received_at", "date_deces").agg(
        F.sum("_n").alias("_n"), F.min("_tie").alias("_tie"))


def register_as_versions(register: DataFrame) -> DataFrame:
    """Turn a merged register back into version rows, for the next merge."""
    return register.select(
        *RECORD_KEY, "received_at", "date_deces", F.col("deliveries").alias("_n"),
        F.struct(*TIE_BREAK).alias("_tie"),
    )


def _date_category(raw: Column, pattern: str, zero_check: Column, parsed: Column, rendered: Column) -> Column:
    return (
        F.when(raw.isNull(), "null")
        .when(raw == UNKNOWN_BIRTH, "sentinel")
        .when(strip_spaces(raw).rlike(pattern) & zero_check, "zero_part")
        .when(parsed.isNotNull() & (raw == rendered), "padded")
        .when(parsed.isNotNull(), "other_format")
        .otherwise("invalid")
    )


def iso_date_category(c: str) -> Column:
    raw = F.col(c)
    parts = F.split(strip_spaces(raw), "-")
    zero = (parts.getItem(1).try_cast("int") == 0) | (parts.getItem(2).try_cast("int") == 0)
    parsed = parse_iso(c)
    return _date_category(raw, ISO_PATTERN, zero, parsed, render_iso(parsed))


def deaths_date_quality(deaths: DataFrame) -> DataFrame:
    """Register dates per column by usability category."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), iso_date_category(c).alias("category"))
          for c in ("date_naissance", "date_deces")]
    )
    return (
        deaths.select(F.explode(pairs).alias("_p"))
        .groupBy("_p.column_name", "_p.category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def deaths_quarantine(deaths: DataFrame) -> DataFrame:
    """Register rows that can never link, with the first reason that applies."""
    reason = (
        F.when(unknown_birth(), "unknown_birth")
        .when(parse_iso("date_naissance").isNull(), "bad_birth")
        .when(F.col("nom").isNull() | F.col("prenom").isNull(), "no_name")
    )
    return deaths.select("nom", "prenom", "date_naissance", "source_file", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def delivery_lag_quantiles(deaths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th-percentile delivery delay per arrival year.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    its rank error is at most ``1 / accuracy`` of the group size.
    """
    lagged = deaths.select(F.year(utc_date("received_at")).cast("long").alias("year"), lag_days().alias("_lag"))
    q = F.percentile_approx("_lag", [0.5, 0.95], accuracy)
    return (
        lagged.where(F.col("_lag").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("year", "rows", F.col("_q")[0].cast("long").alias("p50_lag"),
                F.col("_q")[1].cast("long").alias("p95_lag"))
    )


def surname_heavy_hitters(deaths: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent normalised register surnames with their counts.

    Counts are exact: a partial-aggregated count per surname, then a top-k
    that keeps ``k`` rows per partition before the final merge.
    """
    counts = (
        deaths.select(normalise("nom").alias("nom"))
        .where(F.col("nom").isNotNull())
        .groupBy("nom")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.orderBy(F.col("rows").desc(), F.col("nom").asc()).limit(k)
