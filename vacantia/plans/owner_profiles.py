"""Owner-file audits: account shapes, name and date quality, age spread."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import DMY_PATTERN, parse_dmy, render_dmy
from vacantia.functions.labels import count_if
from vacantia.functions.names import strip_spaces
from vacantia.operators.owners import sole_owners

SHORT_YEAR_PATTERN = r"^\d{1,2}/\d{1,2}/\d{2}$"
PERSON = "1"


def account_ownership_profile(owners: DataFrame) -> DataFrame:
    """Accounts by number of owner rows, with repeats and person-only counts."""
    everything = F.struct(*[F.col(c) for c in owners.columns])
    per_account = owners.where(F.col("id_dnupro").isNotNull()).groupBy("id_dnupro").agg(
        F.count(F.lit(1)).alias("owner_rows"),
        F.count_distinct(everything).alias("_variants"),
        F.bool_and(F.coalesce(F.col("gtoper") == PERSON, F.lit(False))).alias("_persons"),
    )
    return per_account.groupBy("owner_rows").agg(
        F.count(F.lit(1)).alias("accounts"),
        count_if(F.col("_variants") < F.col("owner_rows")).alias("with_repeats"),
        count_if(F.col("_persons")).alias("persons_only"),
    )


def name_category(c: str) -> Column:
    v = F.col(c)
    return (
        F.when(v.isNull(), "null")
        .when(strip_spaces(v) == "", "blank")
        .when(v.rlike(r"[%_]"), "wildcard")
        .when(v.rlike(r"[^\x00-\x7F]"), "non_ascii")
        .when(v != F.upper(strip_spaces(v)), "not_normalised")
        .otherwise("clean")
    )


def owner_name_quality(owners: DataFrame) -> DataFrame:
    """Person names that will match too much or too little, per column."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), name_category(c).alias("category")) for c in ("dnomlp", "dprnlp")]
    )
    return (
        owners.where(F.col("gtoper") == PERSON)
        .select(F.explode(pairs).alias("_p"))
        .groupBy("_p.column_name", "_p.category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def birth_date_category(c: str = "jdatnss") -> Column:
    raw = F.col(c)
    t = strip_spaces(raw)
    parts = F.split(t, "/")
    zero = (parts.getItem(0).try_cast("int") == 0) | (parts.getItem(1).try_cast("int") == 0)
    parsed = parse_dmy(c)
    return (
        F.when(raw.isNull(), "null")
        .when(t == "", "empty")
        .when(t.rlike(DMY_PATTERN) & zero, "zero_part")
        .when(t.rlike(SHORT_YEAR_PATTERN), "short_year")
        .when(parsed.isNotNull() & (raw == render_dmy(parsed)), "padded")
        .when(parsed.isNotNull(), "other_format")
        .otherwise("invalid")
    )


def owners_date_quality(owners: DataFrame) -> DataFrame:
    """Owner birth dates by usability, per person/legal-body kind."""
    return owners.groupBy("gtoper", birth_date_category("jdatnss").alias("category")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def owner_age_quantiles_by_department(owners: DataFrame, as_of: date, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th age percentiles of sole owners per department."""
    ages = sole_owners(owners, as_of, columns=("jdatnss",)).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.1, 0.5, 0.9], accuracy)
    return (
        ages.groupBy(F.substring("id_dnupro", 1, 2).alias("department"))
        .agg(F.count(F.lit(1)).alias("owners"), q.alias("_q"))
        .select("department", "owners", *[F.col("_q")[i].cast("long").alias(n)
                                          for i, n in enumerate(("p10", "p50", "p90"))])
    )
