"""Owner-side stages: sole-owner accounts and recorded legal status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import ZERO_PARTS_NULL, completed_years, parse_dmy
from vacantia.functions.labels import in_succession

SOLE_OWNER_COLUMNS = ("dnomlp", "dprnlp", "jdatnss", "ccodem")


def sole_owners(
    owners: DataFrame,
    as_of: date,
    columns: tuple[str, ...] = SOLE_OWNER_COLUMNS,
    zero_parts: str = ZERO_PARTS_NULL,
) -> DataFrame:
    """Owner rows of accounts held by exactly one row, with the age on ``as_of``.

    Rows are counted per account before any other check, so an account whose
    row was entered twice is not sole, just like a jointly held account. NULL
    accounts are never sole. The count and the single row are taken in one
    aggregation: map-side partial aggregation collapses a heavily repeated
    account before the shuffle, so no account's rows gather in one task.
    ``age`` is NULL when the birth date does not parse.
    """
    grouped = (
        owners.where(F.col("id_dnupro").isNotNull())
        .groupBy("id_dnupro")
        .agg(F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*columns)).alias("_row"))
        .where(F.col("_rows") == 1)
        .select("id_dnupro", *[F.col(f"_row.{c}").alias(c) for c in columns])
    )
    return grouped.withColumn("age", completed_years(parse_dmy("jdatnss", zero_parts), as_of))


def account_rows(owners: DataFrame) -> DataFrame:
    """Rows per non-NULL account and whether any row is in succession."""
    return (
        owners.where(F.col("id_dnupro").isNotNull())
        .groupBy("id_dnupro")
        .agg(F.count(F.lit(1)).alias("owner_rows"), F.bool_or(in_succession("ccodem")).alias("in_succession"))
    )


def succession_status(owners: DataFrame) -> DataFrame:
    """Accounts with their row count and whether a succession is already recorded."""
    return account_rows(owners).select("id_dnupro", "owner_rows", "in_succession")
