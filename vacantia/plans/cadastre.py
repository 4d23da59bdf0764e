"""Cadastre and built-unit audits: geometry, labels, addresses, stock and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.geometry import KIND_OTHER, to_multipolygon, wkb_header, wkb_kind
from vacantia.functions.labels import (
    FLAT,
    HOUSE,
    count_if,
    is_dwelling,
    is_social,
    search_label,
    section_id,
    street_address,
    strip_leading_zeros,
)
from vacantia.operators.joins import bounded_broadcast


def _commune_names(communes: DataFrame) -> DataFrame:
    return bounded_broadcast(communes.select("id_com", F.col("texte").alias("commune")))


def parcel_geometry_profile(parcels: DataFrame) -> DataFrame:
    """Parcels per WKB kind with byte totals."""
    size = F.coalesce(F.octet_length("geom"), F.lit(0)).cast("long")
    return parcels.select(wkb_kind("geom").alias("kind"), size.alias("_bytes")).groupBy("kind").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.sum("_bytes").cast("long").alias("total_bytes"),
        F.max("_bytes").cast("long").alias("max_bytes"),
    )


def geometry_rejects(parcels: DataFrame) -> DataFrame:
    """Parcels whose geometry no map layer accepts (EWKB, Z/M, other types, junk)."""
    return parcels.where(F.col("geom").isNotNull() & (wkb_kind("geom") == KIND_OTHER)).select(
        "id_par", "id_com", F.lower(F.hex(wkb_header("geom"))).alias("header"),
        F.octet_length("geom").cast("long").alias("geom_bytes"),
    )


def multipolygon_parcels(parcels: DataFrame) -> DataFrame:
    """Every acceptable parcel with its geometry promoted to MultiPolygon."""
    kept = parcels.where(F.col("geom").isNull() | (wkb_kind("geom") != KIND_OTHER))
    return kept.select("id_par", "id_com", "pre", "section", "parcelle", to_multipolygon("geom").alias("geom"))


def parcel_search_labels(parcels: DataFrame, communes: DataFrame) -> DataFrame:
    """Search text and section identifier for every parcel of a listed municipality."""
    return parcels.select("id_par", "id_com", "pre", "section", "parcelle").join(
        _commune_names(communes), "id_com"
    ).select("id_par", "id_com", section_id().alias("id_sec"), "commune", search_label().alias("recherche"))


def section_index(parcels: DataFrame, communes: DataFrame) -> DataFrame:
    """Cadastral sections per municipality with their parcel counts."""
    sections = (
        parcels.where(F.col("id_com").isNotNull())
        .groupBy("id_com", "pre", "section")
        .agg(F.count(F.lit(1)).alias("parcels"))
    )
    return sections.join(_commune_names(communes), "id_com", "left").select(
        "id_com", "pre", "section", section_id().alias("id_sec"),
        strip_leading_zeros("section").alias("section_label"), "parcels", "commune",
    )


def premises_addresses(premises: DataFrame) -> DataFrame:
    """Postal-style address line for every built unit."""
    return premises.select("id_local", "id_com", street_address().alias("adresse")).withColumn(
        "no_address", F.col("adresse") == ""
    )


def dwelling_stock_by_commune(premises: DataFrame, communes: DataFrame) -> DataFrame:
    """Houses, flats, other units and social units per municipality."""
    stock = premises.where(F.col("id_com").isNotNull()).groupBy("id_com").agg(
        F.count(F.lit(1)).alias("units"),
        count_if(F.col("dteloc") == HOUSE).alias("houses"),
        count_if(F.col("dteloc") == FLAT).alias("flats"),
        count_if(~F.coalesce(is_dwelling("dteloc"), F.lit(False))).alias("other_units"),
        count_if(is_social("hlmsem")).alias("social_units"),
    )
    return stock.join(_commune_names(communes), "id_com", "left").select(
        "id_com", "commune", "units", "houses", "flats", "other_units", "social_units"
    )


def lot_counts(lots: DataFrame) -> DataFrame:
    return lots.groupBy("id_local").agg(F.count(F.lit(1)).alias("lot_count"))


def lots_per_unit_profile(premises: DataFrame, lots: DataFrame) -> DataFrame:
    """Built units by type and by how many lots they carry."""
    counted = premises.select("id_local", "dteloc").join(lot_counts(lots), "id_local", "left")
    return (
        counted.select("dteloc", F.coalesce("lot_count", F.lit(0)).cast("long").alias("lot_count"))
        .groupBy("dteloc", "lot_count")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def premises_parcel_owner_mismatch(premises: DataFrame, parcel_accounts: DataFrame) -> DataFrame:
    """Built units owned by another account than their parcel."""
    units = premises.select("id_local", "id_par", F.col("id_dnupro").alias("unit_owner"), "dteloc")
    land = parcel_accounts.select("id_par", F.col("id_dnupro").alias("parcel_owner"))
    return (
        units.join(land, "id_par")
        .where(~F.col("unit_owner").eqNullSafe(F.col("parcel_owner")))
        .select("id_local", "id_par", "unit_owner", "parcel_owner", "dteloc")
    )


def premises_per_owner_top(premises: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts holding the most built units, ranked.

    Per-account counts are partial-aggregated, so the landlord holding a
    tenth of all units reduces map-side; the distinct parcel count is first
    aggregated per (account, parcel). Only ``n`` rows reach the final rank.
    """
    per_account = premises.where(F.col("id_dnupro").isNotNull()).groupBy("id_dnupro").agg(
        F.count(F.lit(1)).alias("units"),
        count_if(F.col("dteloc") == HOUSE).alias("houses"),
        count_if(F.col("dteloc") == FLAT).alias("flats"),
        count_if(is_social("hlmsem")).alias("social_units"),
        F.count_distinct("id_par").alias("parcels"),
    )
    top = per_account.orderBy(F.col("units").desc(), F.col("id_dnupro").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("id_dnupro").asc()))
    return top.select(rank.cast("long").alias("rank"), "id_dnupro", "units", "houses", "flats", "social_units",
                      "parcels")


def parcels_per_owner(parcel_accounts: DataFrame) -> DataFrame:
    """Land held per account: parcels, area, built parcels, municipalities."""
    return parcel_accounts.where(F.col("id_dnupro").isNotNull()).groupBy("id_dnupro").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.coalesce(F.sum("dcntpa"), F.lit(0)).cast("long").alias("area"),
        count_if(F.col("gparbat") == "1").alias("built"),
        F.count_distinct("id_com").alias("communes"),
    )


def _missing(rows: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Row counts per ``key`` value that is NULL or absent from ``ref``.

    Rows are counted per key before the anti-join, so the join sees one row
    per distinct key and a key carried by a large share of rows (the
    landlord's account) collapses map-side.
    """
    refs = ref.select(F.col(ref_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.join(refs, key, "left_anti")


def referential_gaps(
    premises: DataFrame, lots: DataFrame, parcels: DataFrame, parcel_accounts: DataFrame, owners: DataFrame,
    communes: DataFrame,
) -> DataFrame:
    """Rows dropped by the reports' inner joins because a reference is missing."""
    checks = [
        ("premises_without_parcel", premises, "id_par", parcels, "id_par"),
        ("premises_without_commune", premises, "id_com", communes, "id_com"),
        ("premises_without_owner", premises, "id_dnupro", owners, "id_dnupro"),
        ("lots_without_premises", lots, "id_local", premises, "id_local"),
        ("parcel_accounts_without_parcel", parcel_accounts, "id_par", parcels, "id_par"),
        ("parcel_accounts_without_owner", parcel_accounts, "id_dnupro", owners, "id_dnupro"),
        ("parcels_without_commune", parcels, "id_com", communes, "id_com"),
        ("parcels_without_account", parcels, "id_par", parcel_accounts, "id_par"),
    ]
    out = None
    for name, rows, key, ref, ref_key in checks:
        counted = _missing(rows, key, ref, ref_key).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows")
        ).select(F.lit(name).alias("check"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out
