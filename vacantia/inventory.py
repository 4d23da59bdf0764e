"""Building blocks of the reports, each runnable on its own over the tables.

Every function applies one stage, predicate, join, aggregate or column
expression of the reports to the input tables in ``tables_dir`` and returns
a lazy DataFrame, so each block can be inspected and checked in isolation.
The reports themselves compose the same package functions.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia import DEFAULT_AS_OF
from vacantia.functions import dates, geometry, labels, names
from vacantia.operators import linkage as lk
from vacantia.operators import owners as ow
from vacantia.session import scratch_path
from vacantia.sources.readers import read_table
from vacantia.sources.sinks import read_layer
from vacantia.sources.sinks import write_layer as write_layer_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------------- scans


def scan_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner columns the linkage reads."""
    return _t(spark, tables_dir, "owners").select("id_dnupro", "dnomlp", "dprnlp", "jdatnss", "ccodem")


def scan_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register columns the linkage reads."""
    return _t(spark, tables_dir, "deaths").select("nom", "prenom", "date_naissance", "date_deces")


def scan_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel identifiers, section parts and geometry."""
    return _t(spark, tables_dir, "parcels").select("id_par", "id_com", "pre", "section", "parcelle", "geom")


def scan_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes and names."""
    return _t(spark, tables_dir, "communes").select("id_com", "texte")


def scan_parcel_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel ownership, address parts, area and built flag."""
    return _t(spark, tables_dir, "parcel_accounts").select(
        "id_par", "id_com", "id_dnupro", "dnvoiri", "dindic", "cconvo", "dvoilib", "dcntpa", "gparbat"
    )


def scan_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot-to-unit links with lot number and share."""
    return _t(spark, tables_dir, "lots").select("id_local", "klot", "dnulot", "dnumql", "ddenql")


def scan_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built units with every declared column."""
    return _t(spark, tables_dir, "premises")


def write_layer(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write the lot layer to a fresh folder under the checkpoint folder and read it back."""
    from vacantia.jobs import deceased_owner_lots

    path = scratch_path(spark, f"layers/deceased_owner_lots-{uuid.uuid4().hex}")
    write_layer_table(deceased_owner_lots(spark, tables_dir, as_of), path)
    return read_layer(spark, path)


# ------------------------------------------------- projections and filters


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built units with picked, computed and renamed columns, as the lot layer shows them."""
    return _t(spark, tables_dir, "premises").select(
        "id_local", "id_com", F.col("ccodep").alias("dep"), labels.street_address().alias("adresse"),
        labels.dwelling_label("dteloc").alias("type_local"), F.col("cconlc").alias("nature_local"),
    )


def filter_dwelling_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built units that are houses or flats; NULL and other types drop out."""
    return _t(spark, tables_dir, "premises").where(labels.is_dwelling("dteloc")).select("id_local", "dteloc")


def filter_birth_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows whose birth date is not the unknown marker; NULL passes."""
    deaths = _t(spark, tables_dir, "deaths")
    return deaths.where(~F.col("date_naissance").eqNullSafe(dates.UNKNOWN_BIRTH)).select(
        "nom", "prenom", "date_naissance"
    )


def filter_plausible_age(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sole owners whose age lies strictly between 1 and 200."""
    sole = ow.sole_owners(_t(spark, tables_dir, "owners"), as_of)
    return sole.where(lk.plausible_age("age")).select("id_dnupro", "age")


def name_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each owner's full-name field contains the owner's normalised surname."""
    owners = _t(spark, tables_dir, "owners")
    return owners.select(
        "id_dnupro", "dnulp", "dnomlp", "ddenom",
        names.name_contains(names.normalise("ddenom"), names.normalise("dnomlp")).alias("contains"),
    )


def death_age_flags(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per register row: death after the 3-year cut-off, before the 10- and 30-year ones."""
    deaths = _t(spark, tables_dir, "deaths")
    flags = lk.death_flags(dates.parse_iso("date_deces"), as_of)
    return deaths.select("nom", "prenom", "date_deces", *[flags[f].alias(f) for f in lk.FLAGS])


# ------------------------------------------------------------------- joins


def semi_join_unique_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner rows whose account occurs in exactly one row, as an explicit semi-join."""
    owners = _t(spark, tables_dir, "owners")
    single = (owners.where(F.col("id_dnupro").isNotNull()).groupBy("id_dnupro").count()
              .where(F.col("count") == 1).select("id_dnupro"))
    return owners.join(single, "id_dnupro", "left_semi").select("id_dnupro", "dnomlp", "dprnlp", "jdatnss")


def join_lot_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots joined to their built unit."""
    lots, premises = _t(spark, tables_dir, "lots"), _t(spark, tables_dir, "premises")
    return lots.select("id_local", "klot").join(premises.select("id_local", "id_dnupro", "dteloc"), "id_local")


def join_premises_owner(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Built units joined to their sole owner."""
    premises = _t(spark, tables_dir, "premises").select("id_local", "id_dnupro")
    sole = ow.sole_owners(_t(spark, tables_dir, "owners"), as_of).select("id_dnupro", "age")
    return premises.join(sole, "id_dnupro").select("id_local", "id_dnupro", "age")


def join_owner_death(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sole owners joined to their death summary: the owner set is used twice, in the linkage and here."""
    owners, deaths = _t(spark, tables_dir, "owners"), _t(spark, tables_dir, "deaths")
    sole = ow.sole_owners(owners, as_of)
    summary = lk.death_summary(sole, deaths, as_of).select("id_dnupro", "date_deces")
    return sole.select("id_dnupro", "jdatnss").join(summary, "id_dnupro")


def join_premises_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built units joined to their parcel's geometry."""
    premises = _t(spark, tables_dir, "premises").select("id_local", "id_par")
    parcels = _t(spark, tables_dir, "parcels").select("id_par", "geom")
    return premises.join(parcels, "id_par").select("id_local", "id_par", "geom")


def join_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built units joined to their municipality name (bounded broadcast)."""
    from vacantia.operators.joins import bounded_broadcast

    premises = _t(spark, tables_dir, "premises").select("id_local", "id_com")
    communes = bounded_broadcast(_t(spark, tables_dir, "communes").select("id_com", F.col("texte").alias("commune")))
    return premises.join(communes, "id_com").select("id_local", "id_com", "commune")


def join_parcel_owner(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Parcel rows joined to the parcel and to the account's sole owner."""
    accounts = _t(spark, tables_dir, "parcel_accounts").select("id_par", "id_dnupro")
    parcels = _t(spark, tables_dir, "parcels").select("id_par", "id_com")
    sole = ow.sole_owners(_t(spark, tables_dir, "owners"), as_of).select("id_dnupro", "age")
    return accounts.join(parcels, "id_par").join(sole, "id_dnupro").select("id_par", "id_com", "id_dnupro", "age")


# -------------------------------------------------------------- aggregates


def count_having(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts held by exactly one owner row."""
    owners = _t(spark, tables_dir, "owners")
    return (owners.where(F.col("id_dnupro").isNotNull()).groupBy("id_dnupro")
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") == 1).select("id_dnupro"))


def _links(spark: SparkSession, tables_dir: str, as_of: date) -> DataFrame:
    owners, deaths = _t(spark, tables_dir, "owners"), _t(spark, tables_dir, "deaths")
    return lk.death_links(ow.sole_owners(owners, as_of), deaths)


def latest_death_date(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per matched account, the greatest linked death date as text."""
    return _links(spark, tables_dir, as_of).groupBy("id_dnupro").agg(F.max("date_deces").alias("date_deces"))


def any_flag(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per matched account, the three death flags over all its links."""
    links = _links(spark, tables_dir, as_of)
    flags = lk.death_flags(dates.parse_iso("date_deces"), as_of)
    return links.groupBy("id_dnupro").agg(*[F.bool_or(flags[f]).alias(f) for f in lk.FLAGS])


def sort_oldest_death(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Matched accounts, oldest death first, NULL last."""
    owners, deaths = _t(spark, tables_dir, "owners"), _t(spark, tables_dir, "deaths")
    summary = lk.death_summary(ow.sole_owners(owners, as_of), deaths, as_of)
    return summary.select("id_dnupro", "date_deces").orderBy(F.col("date_deces").asc_nulls_last(), "id_dnupro")


# ------------------------------------------------------ scalar expressions


def upper_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names upper-cased."""
    return _t(spark, tables_dir, "owners").select(
        "id_dnupro", F.upper("dnomlp").alias("dnomlp"), F.upper("dprnlp").alias("dprnlp")
    )


def trim_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names with outer spaces stripped."""
    return _t(spark, tables_dir, "owners").select(
        "id_dnupro", names.strip_spaces("dnomlp").alias("dnomlp"), names.strip_spaces("dprnlp").alias("dprnlp")
    )


def strip_leading_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel section and number without leading zeros."""
    return _t(spark, tables_dir, "parcels").select(
        "id_par", labels.strip_leading_zeros("section").alias("section"),
        labels.strip_leading_zeros("parcelle").alias("parcelle"),
    )


def concat_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street number and street joined; any NULL part gives NULL."""
    return _t(spark, tables_dir, "premises").select(
        "id_local", F.concat(F.col("dnvoiri"), F.lit(" "), F.col("dvoilib")).alias("text")
    )


def coalesce_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address parts of built units with NULL read as empty text."""
    return _t(spark, tables_dir, "premises").select(
        "id_local", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("dnvoiri", "dindic", "dvoilib")]
    )


def dwelling_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwelling type codes of built units with their labels."""
    return _t(spark, tables_dir, "premises").select("id_local", "dteloc", labels.dwelling_label().alias("type_local"))


def street_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address line of every built unit."""
    return _t(spark, tables_dir, "premises").select("id_local", labels.street_address().alias("adresse"))


def section_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section identifier of every parcel."""
    return _t(spark, tables_dir, "parcels").select("id_par", labels.section_id().alias("id_sec"))


def search_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search text of every parcel of a listed municipality."""
    parcels, communes = _t(spark, tables_dir, "parcels"), _t(spark, tables_dir, "communes")
    named = parcels.join(communes.select("id_com", F.col("texte").alias("commune")), "id_com")
    return named.select("id_par", labels.search_label().alias("recherche"))


def built_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built flag of every parcel account row."""
    return _t(spark, tables_dir, "parcel_accounts").select("id_par", labels.built_flag().alias("gparbat"))


def parse_dmy_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner birth dates parsed from day-first text."""
    return _t(spark, tables_dir, "owners").select(
        "id_dnupro", "dnulp", "jdatnss", dates.parse_dmy("jdatnss").alias("birth_date")
    )


def parse_iso_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register birth and death dates parsed from ISO text."""
    return _t(spark, tables_dir, "deaths").select(
        "nom", "date_naissance", "date_deces",
        dates.parse_iso("date_naissance").alias("birth_date"), dates.parse_iso("date_deces").alias("death_date"),
    )


def as_of_cutoff(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Register death dates next to the three cut-off dates they are compared with."""
    return _t(spark, tables_dir, "deaths").select(
        "date_deces", *[dates.years_before(as_of, y).alias(f"cutoff_{y}") for y in (3, 10, 30)]
    )


def age_in_years(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Owner ages in completed years on ``as_of``."""
    return _t(spark, tables_dir, "owners").select(
        "id_dnupro", "dnulp", "jdatnss", dates.completed_years(dates.parse_dmy("jdatnss"), as_of).alias("age")
    )


def cast_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel areas cast to text."""
    return _t(spark, tables_dir, "parcel_accounts").select("id_par", F.col("dcntpa").cast("string").alias("dcntpa"))


def to_multipolygon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel geometries with Polygons wrapped as one-part MultiPolygons."""
    parcels = _t(spark, tables_dir, "parcels")
    return parcels.select("id_par", geometry.to_multipolygon("geom").alias("geom"))
