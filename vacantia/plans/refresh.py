"""Yearly refresh of the map layers: merge a new report into last year's layer.

Each layer row is compared by key with the previous layer: rows only in the
new report are added, rows only in the old layer removed, rows in both with
a different tracked value changed. The linkage itself does not depend on the
reference date, so both years are computed from one linkage pass; only ages
and flags are recomputed per date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import completed_years, parse_dmy
from vacantia.operators.linkage import FLAGS, flags_false_when_null, link_owners_to_deaths, plausible_age, summarise_links_at
from vacantia.operators.owners import sole_owners
from vacantia.plans.layers import lot_layer_rows, parcel_layer_rows
from vacantia.session import materialize
from vacantia.sources.sinks import VersionedTable

LOT_KEYS = ("id_local", "klot")
LOT_TRACKED = ("age_proprietaire", "date_deces", *FLAGS)
PARCEL_KEYS = ("id_par",)
PARCEL_TRACKED = ("age", "date_deces", "deces_recent", "deces_ancien")


def accounts_at_dates(owners: DataFrame, deaths: DataFrame, dates: Sequence[date]) -> list[DataFrame]:
    """Matched accounts of plausible age at each date, from a single linkage.

    The accounts are checkpointed with the flags of all dates, so that the
    layers built from them don't repeat the linkage.
    """
    sole = sole_owners(owners, max(dates), columns=("dnomlp", "dprnlp", "jdatnss"))
    links = link_owners_to_deaths(sole, deaths, owner_carry=("id_dnupro", "jdatnss"), death_carry=("date_deces",),
                                  block_owners=owners)
    accounts = materialize(summarise_links_at(links, dates, keys=("id_dnupro", "jdatnss")))
    out = []
    for i, d in enumerate(dates):
        dated = accounts.select("id_dnupro", completed_years(parse_dmy("jdatnss"), d).alias("age"), "date_deces",
                                *[F.col(f"{f}_{i}").alias(f) for f in FLAGS])
        out.append(flags_false_when_null(dated.where(plausible_age("age"))))
    return out


def layer_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Status of every key in either layer, with the tracked values to keep."""
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in tracked], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in tracked], F.lit(True).alias("_in_new"))
    both = o.join(n, list(keys), "full")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    same = None
    for c in tracked:
        eq = F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
        same = eq if same is None else same & eq
    status = (
        F.when(~in_old, "added").when(~in_new, "removed").when(~same, "changed").otherwise("unchanged")
    )
    values = [F.when(in_new, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in tracked]
    return both.select(*keys, status.alias("status"), *values)


def merge_layer(table: VersionedTable, new_rows: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Merge ``new_rows`` into the layer table and return the changes.

    The new layer is committed as the next version only when something was
    added, removed or changed, so rerunning the same merge changes nothing.
    """
    old = table.read()
    if old is None:
        old = new_rows.limit(0)
    changes = layer_changes(old, new_rows, table.keys, tracked)
    if changes.where(F.col("status") != "unchanged").limit(1).count() > 0:
        table.replace(new_rows, table.next_version())
    return changes


def lot_layer_refresh(
    lots: DataFrame, premises: DataFrame, owners: DataFrame, deaths: DataFrame, parcels: DataFrame,
    communes: DataFrame, as_of_a: date, as_of_b: date,
) -> DataFrame:
    """Changes between the lot layer at ``as_of_a`` and at ``as_of_b``."""
    acc_a, acc_b = accounts_at_dates(owners, deaths, (as_of_a, as_of_b))
    old = lot_layer_rows(lots, premises, acc_a, parcels, communes)
    new = lot_layer_rows(lots, premises, acc_b, parcels, communes)
    return layer_changes(old, new, LOT_KEYS, LOT_TRACKED)


def parcel_layer_refresh(
    parcel_accounts: DataFrame, parcels: DataFrame, owners: DataFrame, deaths: DataFrame, communes: DataFrame,
    as_of_a: date, as_of_b: date,
) -> DataFrame:
    """Changes between the parcel layer at ``as_of_a`` and at ``as_of_b``."""
    acc_a, acc_b = accounts_at_dates(owners, deaths, (as_of_a, as_of_b))
    old = parcel_layer_rows(parcel_accounts, parcels, acc_a, communes)
    new = parcel_layer_rows(parcel_accounts, parcels, acc_b, communes)
    return layer_changes(old, new, PARCEL_KEYS, PARCEL_TRACKED)
