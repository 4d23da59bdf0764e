"""Map layers of property recorded under deceased sole owners, and their rollups.

Join order is chosen by hand because cost-based reordering is off by
default: the matched accounts (small) meet the built units first, which
shrinks the largest table before it meets the lots; the wide geometry column
is attached last, to the few surviving rows. Municipality names come from a
table whose size is bounded by the country's municipality count, so it is
broadcast behind a row-count check (see ``operators.joins``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import completed_years, parse_iso
from vacantia.functions.geometry import require_multipolygon
from vacantia.functions.names import strip_spaces
from vacantia.functions.labels import (
    built_flag,
    count_if,
    dwelling_label,
    is_dwelling,
    search_label,
    section_id,
    street_address,
    strip_leading_zeros,
)
from vacantia.functions.web_map import feature, geojson
from vacantia.operators.joins import bounded_broadcast
from vacantia.operators.linkage import FLAGS, death_summary, deceased_accounts, flags_false_when_null
from vacantia.operators.owners import sole_owners, succession_status

LOT_LAYER_COLUMNS = (
    "id_local", "klot", "num_lot", "id_com", "commune", "dep", "adresse", "type_local", "nature_local",
    "age_proprietaire", "date_deces", "deces_recent", "deces_ancien", "deces_tres_ancien", "geom",
)
PARCEL_LAYER_COLUMNS = (
    "age", "id_com", "parcelle", "section", "id_par", "id_sec", "commune", "recherche", "contenance", "geom",
    "date_deces", "deces_recent", "deces_ancien", "gparbat",
)


def matched_accounts(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Death summary rows of plausible age, flags with NULL read as false."""
    summary = death_summary(sole_owners(owners, as_of), deaths, as_of, block_owners=owners)
    return flags_false_when_null(deceased_accounts(summary))


def residential_lots(lots: DataFrame, premises: DataFrame) -> DataFrame:
    """Lots joined to their built unit, houses and flats only; all columns kept."""
    units = premises.where(is_dwelling("dteloc"))
    other = [c for c in premises.columns if c != "id_local"]
    return lots.join(units, "id_local").select(*lots.columns, *other)


def lot_layer_rows(
    lots: DataFrame, premises: DataFrame, accounts: DataFrame, parcels: DataFrame, communes: DataFrame
) -> DataFrame:
    """Lot layer rows, unordered, from already matched accounts."""
    units = (
        premises.where(is_dwelling("dteloc"))
        .select("id_local", "id_par", "id_dnupro", "id_com", "ccodep", "dteloc", "cconlc",
                street_address().alias("adresse"))
        .join(accounts.select("id_dnupro", "age", "date_deces", *FLAGS), "id_dnupro")
    )
    with_lots = lots.select("id_local", "klot", "dnulot").join(units, "id_local")
    with_names = with_lots.join(bounded_broadcast(communes.select("id_com", F.col("texte").alias("commune"))),
                                "id_com")
    with_geom = with_names.join(parcels.select("id_par", "geom"), "id_par")
    return with_geom.select(
        "id_local", "klot", F.col("dnulot").alias("num_lot"), "id_com", "commune", F.col("ccodep").alias("dep"),
        "adresse", dwelling_label("dteloc").alias("type_local"), F.col("cconlc").alias("nature_local"),
        F.col("age").alias("age_proprietaire"), "date_deces", *FLAGS,
        require_multipolygon("geom", "lot layer").alias("geom"),
    )


def deceased_owner_lots(
    lots: DataFrame, premises: DataFrame, owners: DataFrame, deaths: DataFrame, parcels: DataFrame,
    communes: DataFrame, as_of: date,
) -> DataFrame:
    """House and flat lots whose sole owner matches a death record, oldest death first."""
    rows = lot_layer_rows(lots, premises, matched_accounts(owners, deaths, as_of), parcels, communes)
    return rows.orderBy(F.col("date_deces").asc_nulls_last(), "id_local", "klot")


def parcel_layer_rows(
    parcel_accounts: DataFrame, parcels: DataFrame, accounts: DataFrame, communes: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Parcel layer rows from already matched accounts, plus ``extra`` columns."""
    held = parcel_accounts.select("id_par", "id_dnupro", "dcntpa", "gparbat").join(
        accounts.select("id_dnupro", "age", "date_deces", "deces_recent", "deces_ancien"), "id_dnupro"
    )
    located = held.join(parcels.select("id_par", "id_com", "pre", "section", "parcelle", "geom"), "id_par")
    named = located.join(bounded_broadcast(communes.select("id_com", F.col("texte").alias("commune"))), "id_com")
    return named.select(
        "age", "id_com", strip_leading_zeros("parcelle").alias("parcelle"),
        strip_leading_zeros("section").alias("section"), "id_par", section_id().alias("id_sec"), "commune",
        search_label().alias("recherche"), F.col("dcntpa").alias("contenance"),
        require_multipolygon("geom", "parcel layer").alias("geom"), "date_deces", "deces_recent", "deces_ancien",
        built_flag("gparbat").alias("gparbat"), *extra,
    )


def deceased_owner_parcels(
    parcel_accounts: DataFrame, parcels: DataFrame, owners: DataFrame, deaths: DataFrame, communes: DataFrame,
    as_of: date,
) -> DataFrame:
    """Parcels whose land-tax account has a sole owner matching a death record."""
    return parcel_layer_rows(parcel_accounts, parcels, matched_accounts(owners, deaths, as_of), communes)


def web_map_features(parcel_layer: DataFrame) -> DataFrame:
    """Each located parcel of the layer as a GeoJSON feature, with the box around it in degrees."""
    placed = parcel_layer.where(F.col("geom").isNotNull()).withColumn("_map", geojson("geom"))
    properties = F.struct(*[c for c in parcel_layer.columns if c != "geom"])
    return placed.select(
        "id_par", "id_com", feature(F.col("id_par"), properties, F.col("_map.geometry")).alias("feature"),
        *[f"_map.{c}" for c in ("lon_min", "lat_min", "lon_max", "lat_max")])


def deceased_owner_premises(
    premises: DataFrame, owners: DataFrame, deaths: DataFrame, communes: DataFrame, lots: DataFrame,
    as_of: date,
) -> DataFrame:
    """All built units of matched accounts, with address, flags and lot count."""
    accounts = matched_accounts(owners, deaths, as_of)
    units = premises.select(
        "id_local", "id_par", "id_com", "dteloc", "cconlc", "id_dnupro", street_address().alias("adresse")
    ).join(accounts.select("id_dnupro", "age", "date_deces", *FLAGS), "id_dnupro")
    lot_counts = lots.groupBy("id_local").agg(F.count(F.lit(1)).alias("lot_count"))
    names = bounded_broadcast(communes.select("id_com", F.col("texte").alias("commune")))
    return (
        units.join(lot_counts, "id_local", "left")
        .join(names, "id_com", "left")
        .select(
            "id_local", "id_par", "id_com", "dteloc", "cconlc", "commune", "adresse", "age", "date_deces", *FLAGS,
            F.coalesce("lot_count", F.lit(0)).cast("long").alias("lot_count"),
        )
    )


def deceased_owner_accounts(
    owners: DataFrame, deaths: DataFrame, parcel_accounts: DataFrame, parcels: DataFrame, premises: DataFrame,
    lots: DataFrame, as_of: date,
) -> DataFrame:
    """One case-file line per matched account: death facts and holdings.

    Holdings are pre-aggregated per account before meeting the matched
    accounts, so the heavily skewed landlord account reduces map-side.
    """
    accounts = matched_accounts(owners, deaths, as_of)
    land = (
        parcel_accounts.select("id_par", "id_dnupro", "dcntpa")
        .join(parcels.select("id_par"), "id_par", "left_semi")
        .groupBy("id_dnupro")
        .agg(F.count(F.lit(1)).alias("parcel_count"), F.sum("dcntpa").alias("total_area"))
    )
    lot_counts = lots.groupBy("id_local").agg(F.count(F.lit(1)).alias("_lots"))
    built = (
        premises.select("id_local", "id_dnupro")
        .join(lot_counts, "id_local", "left")
        .groupBy("id_dnupro")
        .agg(F.count(F.lit(1)).alias("premises_count"), F.sum(F.coalesce("_lots", F.lit(0))).alias("lot_count"))
    )
    return (
        accounts.join(land, "id_dnupro", "left")
        .join(built, "id_dnupro", "left")
        .select(
            "id_dnupro", "age", "date_deces", *FLAGS,
            F.coalesce("parcel_count", F.lit(0)).cast("long").alias("parcel_count"),
            F.coalesce("total_area", F.lit(0)).cast("long").alias("total_area"),
            F.coalesce("premises_count", F.lit(0)).cast("long").alias("premises_count"),
            F.coalesce("lot_count", F.lit(0)).cast("long").alias("lot_count"),
        )
    )


def deceased_owner_lots_by_commune(lot_layer: DataFrame) -> DataFrame:
    return lot_layer.groupBy("id_com").agg(
        F.first("commune").alias("commune"),
        F.count(F.lit(1)).alias("lots"),
        F.count_distinct("id_local").alias("units"),
        count_if(F.col("deces_recent")).alias("recent"),
        count_if(F.col("deces_ancien")).alias("old"),
        count_if(F.col("deces_tres_ancien")).alias("very_old"),
    )


def deceased_lots_by_building(lot_layer: DataFrame, premises: DataFrame) -> DataFrame:
    """Lot-layer rows per building and staircase of a co-ownership parcel.

    One row per (parcel, building, staircase) holding at least one listed
    lot: lots, distinct units, oldest death (text order) and lots whose owner
    died over thirty years ago.
    """
    units = premises.select("id_local", "id_par", "dnubat", "nesc")
    rows = lot_layer.select("id_local", "date_deces", "deces_tres_ancien").join(units, "id_local")
    return rows.groupBy("id_par", "dnubat", "nesc").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count_distinct("id_local").alias("units"),
        F.min("date_deces").alias("oldest_death"),
        count_if(F.col("deces_tres_ancien")).alias("very_old"),
    )


def deceased_owner_parcels_by_commune(parcel_layer: DataFrame) -> DataFrame:
    return parcel_layer.groupBy("id_com").agg(
        F.first("commune").alias("commune"),
        F.count(F.lit(1)).alias("parcels"),
        F.coalesce(F.sum("contenance"), F.lit(0)).cast("long").alias("area"),
        count_if(F.col("gparbat") == "1").alias("built"),
        count_if(F.col("deces_recent")).alias("recent"),
        count_if(F.col("deces_ancien")).alias("old"),
    )


def top_communes_deceased_area(parcel_layer: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` municipalities with the most land held by deceased sole owners.

    A top-k by a global order: Spark plans ``orderBy().limit()`` as a
    per-partition top-k followed by a merge of ``n`` rows per partition.
    """
    by_commune = deceased_owner_parcels_by_commune(parcel_layer)
    top = by_commune.orderBy(F.col("area").desc(), F.col("id_com").asc()).limit(n)
    return top.select(
        F.row_number().over(_rank_window("area", "id_com")).cast("long").alias("rank"),
        "id_com", "commune", "area", "parcels",
    )


def _rank_window(desc_col: str, asc_col: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(desc_col).desc(), F.col(asc_col).asc())


def ownerless_candidate_parcels(
    parcel_accounts: DataFrame, parcels: DataFrame, owners: DataFrame, deaths: DataFrame, communes: DataFrame,
    as_of: date,
) -> DataFrame:
    """Parcels whose sole owner died more than thirty years before ``as_of``."""
    accounts = matched_accounts(owners, deaths, as_of).where(F.col("deces_tres_ancien"))
    layer = parcel_layer_rows(parcel_accounts, parcels, accounts, communes, extra=("id_dnupro",))
    status = succession_status(owners).select("id_dnupro", "in_succession")
    with_owner = layer.join(status, "id_dnupro", "left")
    return with_owner.select(
        "id_par", "id_com", "commune", "contenance", "age", "date_deces",
        F.coalesce("in_succession", F.lit(False)).alias("in_succession"),
    )


def transfer_date(c: str = "jdatat") -> F.Column:
    """Last transfer date written ``DDMMYYYY``; NULL when absent or not a real date."""
    t = strip_spaces(c)
    return F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "ddMMyyyy"))


def vacancy_signals(premises: DataFrame, owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Built units of matched accounts and whether they changed hands since the death.

    A unit still recorded under a deceased owner with no transfer after the
    (latest linked) death is a stronger ownerless-property lead than the
    death alone. ``transferred_since_death`` is NULL when the death date or
    the transfer date is unknown.
    """
    accounts = matched_accounts(owners, deaths, as_of).select("id_dnupro", "age", "date_deces", "deces_tres_ancien")
    units = premises.select("id_local", "id_dnupro", "id_com", "dteloc", transfer_date().alias("last_transfer"))
    death = parse_iso("date_deces")
    return units.join(accounts, "id_dnupro").select(
        "id_local", "id_dnupro", "id_com", "dteloc", "date_deces", "last_transfer",
        (F.col("last_transfer") > death).alias("transferred_since_death"),
        completed_years(death, as_of).alias("years_since_death"),
        "deces_tres_ancien",
    )


def _per_account(rows: DataFrame, group: str, **sums) -> DataFrame:
    """Pre-aggregate rows per (group, account) before meeting the matched accounts.

    The join then sees one row per distinct pair instead of one per unit, and
    an account holding a large share of all units collapses map-side.
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [expr.alias(name) for name, expr in sums.items()]
    return rows.groupBy(group, "id_dnupro").agg(*aggs)


def _mark_dead(pairs: DataFrame, owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    dead = matched_accounts(owners, deaths, as_of).select("id_dnupro", F.lit(True).alias("_dead"))
    return pairs.join(dead, "id_dnupro", "left").withColumn("_dead", F.coalesce("_dead", F.lit(False)))


def _dead_sum(col: str = "_n"):
    return F.sum(F.when(F.col("_dead"), F.col(col)).otherwise(0)).cast("long")


def condominium_deceased_share(
    lots: DataFrame, premises: DataFrame, owners: DataFrame, deaths: DataFrame, as_of: date
) -> DataFrame:
    """Per co-ownership parcel, the share of residential lots of deceased owners."""
    rows = residential_lots(lots, premises).where(F.col("id_par").isNotNull()).select("id_par", "id_dnupro")
    marked = _mark_dead(_per_account(rows, "id_par"), owners, deaths, as_of)
    return marked.groupBy("id_par").agg(
        F.sum("_n").cast("long").alias("lots"),
        _dead_sum().alias("deceased_lots"),
        (_dead_sum() / F.sum("_n")).cast("double").alias("share"),
        F.count(F.when(F.col("_dead"), F.col("id_dnupro"))).alias("deceased_accounts"),
    )


def deceased_dwelling_share_by_commune(
    premises: DataFrame, owners: DataFrame, deaths: DataFrame, as_of: date
) -> DataFrame:
    dwellings = premises.where(is_dwelling("dteloc") & F.col("id_com").isNotNull()).select("id_com", "id_dnupro")
    marked = _mark_dead(_per_account(dwellings, "id_com"), owners, deaths, as_of)
    return marked.groupBy("id_com").agg(
        F.sum("_n").cast("long").alias("dwellings"),
        _dead_sum().alias("deceased"),
        (_dead_sum() / F.sum("_n")).cast("double").alias("share"),
    )


def deceased_rental_value_by_commune(
    premises: DataFrame, owners: DataFrame, deaths: DataFrame, as_of: date
) -> DataFrame:
    dead = matched_accounts(owners, deaths, as_of).select("id_dnupro")
    units = premises.where(F.col("id_com").isNotNull()).select("id_com", "id_dnupro", "dvltrt")
    pairs = _per_account(units, "id_com", _value=F.sum("dvltrt"), _no_value=count_if(F.col("dvltrt").isNull()))
    held = pairs.join(dead, "id_dnupro")
    return held.groupBy("id_com").agg(
        F.sum("_n").cast("long").alias("units"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast("long").alias("rental_value"),
        F.sum("_no_value").cast("long").alias("units_without_value"),
    )


def approx_deceased_accounts_by_department(
    premises: DataFrame, owners: DataFrame, deaths: DataFrame, as_of: date, rsd: float = 0.01
) -> DataFrame:
    """Units and an estimate of distinct deceased accounts per department.

    The distinct count is a HyperLogLog++ sketch merged across partitions,
    so no account list is gathered anywhere; ``rsd`` is its relative error.
    """
    dead = matched_accounts(owners, deaths, as_of).select("id_dnupro")
    units = premises.where(F.col("id_com").isNotNull()).select(
        F.substring("id_com", 1, 2).alias("department"), "id_dnupro"
    )
    held = _per_account(units, "department").join(dead, "id_dnupro")
    return held.groupBy("department").agg(
        F.sum("_n").cast("long").alias("units"),
        F.approx_count_distinct("id_dnupro", rsd).alias("accounts"),
    )


__all__ = [
    "LOT_LAYER_COLUMNS",
    "PARCEL_LAYER_COLUMNS",
    "approx_deceased_accounts_by_department",
    "condominium_deceased_share",
    "deceased_dwelling_share_by_commune",
    "deceased_owner_accounts",
    "deceased_owner_lots",
    "deceased_owner_lots_by_commune",
    "deceased_owner_parcels",
    "deceased_owner_parcels_by_commune",
    "deceased_owner_premises",
    "deceased_rental_value_by_commune",
    "lot_layer_rows",
    "matched_accounts",
    "ownerless_candidate_parcels",
    "parcel_layer_rows",
    "residential_lots",
    "top_communes_deceased_area",
]
