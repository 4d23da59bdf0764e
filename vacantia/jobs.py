"""One entry point per report: ``job(spark, tables_dir, **parameters)``.

Each job reads the input tables it needs from ``tables_dir`` (one Parquet
folder or file per table, named after the table) with their declared
schemas, and returns a lazy DataFrame. Date-dependent jobs take ``as_of``;
the defaults reproduce the published reports.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia import DEFAULT_AS_OF
from vacantia.functions.dates import ZERO_PARTS_FIRST
from vacantia.operators import linkage as lk
from vacantia.operators import owners as ow
from vacantia.plans import land_grid as lg
from vacantia.plans import layers as ly
from vacantia.plans import link_checks as lc
from vacantia.plans import linkage_reports as lr
from vacantia.plans import missed_deaths as md
from vacantia.plans import parcel_clusters as pc
from vacantia.plans import cadastre as cd
from vacantia.plans import clusters as cl
from vacantia.plans import owner_profiles as op
from vacantia.plans import refresh as rf
from vacantia.plans import register as rg
from vacantia.plans import scoring as sc
from vacantia.plans import successions as su
from vacantia.session import materialize
from vacantia.sources.sinks import VersionedTable, read_layer, write_layer, write_quarantine
from vacantia.sources.readers import conform_profile, read_table, table_path


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _layer(spark: SparkSession, df: DataFrame, output_path: str | None) -> DataFrame:
    """Write a map layer when a path is given and return the new version as written."""
    if output_path is None:
        return df
    write_layer(df, output_path)
    return read_layer(spark, output_path)


def _quarantine(spark: SparkSession, df: DataFrame, output_path: str | None) -> DataFrame:
    """Write rejected rows when a path is given (even none) and return the new version as written."""
    if output_path is None:
        return df
    write_quarantine(df, output_path)
    return read_layer(spark, output_path)


# ---------------------------------------------------------------- linkage core


def sole_owners(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Owner rows of accounts held by exactly one row, with the owner's age on ``as_of``."""
    (owners,) = _t(spark, tables_dir, "owners")
    return ow.sole_owners(owners, as_of).select("id_dnupro", "dnomlp", "dprnlp", "jdatnss", "ccodem", "age")


def death_links(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, method: str = "auto") -> DataFrame:
    """Every (sole owner, register row) pair with the same birth date and contained names."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lk.death_links(ow.sole_owners(owners, as_of), deaths, method=method, block_owners=owners)


def death_links_ngram(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The same pairs as ``death_links``, with every birth date split by surname trigram."""
    return death_links(spark, tables_dir, as_of, method="gram")


def death_links_skip_blank(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The linkage without pairs of owners whose surname or given name is blank."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lk.death_links(ow.sole_owners(owners, as_of), deaths, skip_blank=True, block_owners=owners)


def death_links_zero_parts_first(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The linkage reading a zero day or month of a birth date as the first."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    sole = ow.sole_owners(owners, as_of, zero_parts=ZERO_PARTS_FIRST)
    return lk.death_links(sole, deaths, zero_parts=ZERO_PARTS_FIRST, block_owners=owners)


def death_links_folded(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The linkage ignoring diacritics on both sides, for accented owner names."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lk.death_links(ow.sole_owners(owners, as_of), deaths, fold=True, block_owners=owners)


def death_summary(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per matched sole account: latest death date and the three age-of-death flags."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lk.death_summary(ow.sole_owners(owners, as_of), deaths, as_of, block_owners=owners)


def succession_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: owner rows and whether a succession or widow/heirs status is recorded."""
    (owners,) = _t(spark, tables_dir, "owners")
    return ow.succession_status(owners)


# ------------------------------------------------------------ linkage reports


def death_flag_counts(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Matched accounts per combination of the three death flags."""
    return lr.death_flag_counts(death_summary(spark, tables_dir, as_of))


def flag_transitions(
    spark: SparkSession, tables_dir: str, as_of_a: date = lr.DEFAULT_AS_OF_A, as_of_b: date = DEFAULT_AS_OF
) -> DataFrame:
    """Matched accounts whose death flags differ between two reference dates."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.flag_transitions(owners, deaths, as_of_a, as_of_b)


def death_summary_as_received(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
    received_before: datetime = lr.DEFAULT_RECEIVED_BEFORE,
) -> DataFrame:
    """The death summary as it stood before a given delivery time, to reproduce past reports."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.death_summary_as_received(owners, deaths, as_of, received_before)


def implausible_age_owners(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Matched accounts the layers drop because the owner's computed age is implausible."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.implausible_age_owners(owners, deaths, as_of)


def unmatched_elderly_owners(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, min_age: int = 100
) -> DataFrame:
    """Very old sole owners with no linking death record: likely missed deaths."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.unmatched_elderly_owners(owners, deaths, as_of, min_age)


def succession_triage(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Matched accounts with their recorded legal status, separating known successions from new leads."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.succession_triage(owners, deaths, as_of)


def namesake_risk(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per matched account: links, distinct records and other accounts sharing those records."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.namesake_risk(owners, deaths, as_of)


def death_records_multi_owner(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Register records linked to two or more sole accounts: namesakes or duplicated accounts."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.death_records_multi_owner(owners, deaths, as_of)


def joint_account_deaths(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Jointly held accounts with how many of their owner rows link to a death."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.joint_account_deaths(owners, deaths, as_of)


def duplicate_row_accounts(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Accounts left out only because their single owner row was entered twice."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.duplicate_row_accounts(owners, deaths, as_of)


def linkage_variant_comparison(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pairs, accounts and records found by the strict linkage and each variant."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.linkage_variant_comparison(owners, deaths, as_of)


def birth_date_collisions(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Size of each birth-date block of the linkage, to size the work and spot skew."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.birth_date_collisions(owners, deaths, as_of)


def persons_with_several_accounts(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """People found under several accounts, with how many are sole and matched."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return lr.persons_with_several_accounts(owners, deaths, as_of)


# ------------------------------------------------------------------ map layers


def residential_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-ownership lots joined to their built unit, houses and flats only."""
    lots, premises = _t(spark, tables_dir, "lots", "premises")
    return ly.residential_lots(lots, premises)


def deceased_owner_lots(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, output_path: str | None = None
) -> DataFrame:
    """The lot layer, oldest death first; written as a table when ``output_path`` is given."""
    lots, premises, owners, deaths, parcels, communes = _t(
        spark, tables_dir, "lots", "premises", "owners", "deaths", "parcels", "communes"
    )
    layer = ly.deceased_owner_lots(lots, premises, owners, deaths, parcels, communes, as_of)
    if output_path is None:
        return layer
    written = _layer(spark, layer, output_path)
    return written.orderBy(F.col("date_deces").asc_nulls_last(), "id_local", "klot")


def deceased_owner_parcels(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, output_path: str | None = None
) -> DataFrame:
    """The parcel layer; written as a table when ``output_path`` is given."""
    parcel_accounts, parcels, owners, deaths, communes = _t(
        spark, tables_dir, "parcel_accounts", "parcels", "owners", "deaths", "communes"
    )
    return _layer(spark, ly.deceased_owner_parcels(parcel_accounts, parcels, owners, deaths, communes, as_of),
                  output_path)


def deceased_owner_premises(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """All built units of matched accounts, with address, death flags and lot count."""
    premises, owners, deaths, communes, lots = _t(spark, tables_dir, "premises", "owners", "deaths", "communes", "lots")
    return ly.deceased_owner_premises(premises, owners, deaths, communes, lots, as_of)


def deceased_owner_accounts(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One case-file line per matched account: death facts and land and units held."""
    owners, deaths, parcel_accounts, parcels, premises, lots = _t(
        spark, tables_dir, "owners", "deaths", "parcel_accounts", "parcels", "premises", "lots"
    )
    return ly.deceased_owner_accounts(owners, deaths, parcel_accounts, parcels, premises, lots, as_of)


def deceased_owner_lots_by_commune(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per municipality: lots of the lot layer, by time since death."""
    lots, premises, owners, deaths, parcels, communes = _t(
        spark, tables_dir, "lots", "premises", "owners", "deaths", "parcels", "communes"
    )
    rows = ly.lot_layer_rows(lots, premises, ly.matched_accounts(owners, deaths, as_of), parcels, communes)
    return ly.deceased_owner_lots_by_commune(rows)


def deceased_owner_parcels_by_commune(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Per municipality: parcels and land area of the parcel layer."""
    return ly.deceased_owner_parcels_by_commune(deceased_owner_parcels(spark, tables_dir, as_of))


def deceased_lots_by_building(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Lot-layer rows per co-ownership parcel, building and staircase."""
    lots, premises, owners, deaths, parcels, communes = _t(
        spark, tables_dir, "lots", "premises", "owners", "deaths", "parcels", "communes"
    )
    rows = ly.lot_layer_rows(lots, premises, ly.matched_accounts(owners, deaths, as_of), parcels, communes)
    return ly.deceased_lots_by_building(rows, premises)


def top_communes_deceased_area(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The twenty municipalities with the most land held by deceased sole owners."""
    return ly.top_communes_deceased_area(deceased_owner_parcels(spark, tables_dir, as_of))


def ownerless_candidate_parcels(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Parcels whose sole owner died over thirty years ago, with the succession status."""
    parcel_accounts, parcels, owners, deaths, communes = _t(
        spark, tables_dir, "parcel_accounts", "parcels", "owners", "deaths", "communes"
    )
    return ly.ownerless_candidate_parcels(parcel_accounts, parcels, owners, deaths, communes, as_of)


def condominium_deceased_share(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per co-ownership parcel, the share of residential lots held by deceased sole owners."""
    lots, premises, owners, deaths = _t(spark, tables_dir, "lots", "premises", "owners", "deaths")
    return ly.condominium_deceased_share(lots, premises, owners, deaths, as_of)


def deceased_dwelling_share_by_commune(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Per municipality, the share of houses and flats held by deceased sole owners."""
    premises, owners, deaths = _t(spark, tables_dir, "premises", "owners", "deaths")
    return ly.deceased_dwelling_share_by_commune(premises, owners, deaths, as_of)


def deceased_rental_value_by_commune(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per municipality, units of deceased sole owners and their total rental value."""
    premises, owners, deaths = _t(spark, tables_dir, "premises", "owners", "deaths")
    return ly.deceased_rental_value_by_commune(premises, owners, deaths, as_of)


def approx_deceased_accounts_by_department(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Per department, units and an estimate of distinct deceased accounts."""
    premises, owners, deaths = _t(spark, tables_dir, "premises", "owners", "deaths")
    return ly.approx_deceased_accounts_by_department(premises, owners, deaths, as_of)


def deceased_parcel_clusters(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, max_gap: float = 50.0
) -> DataFrame:
    """Groups of parcels of deceased sole owners that lie within ``max_gap`` metres of each other, chains included."""
    parcel_accounts, parcels, owners, deaths, communes = _t(
        spark, tables_dir, "parcel_accounts", "parcels", "owners", "deaths", "communes"
    )
    accounts = ly.matched_accounts(owners, deaths, as_of)
    return pc.parcel_clusters(ly.parcel_layer_rows(parcel_accounts, parcels, accounts, communes, extra=("id_dnupro",)), max_gap)


# ---------------------------------------------------- near matches, heirs, checks


def missed_death_candidates(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, min_age: int = 100
) -> DataFrame:
    """Register records that differ from a very old, unmatched owner in one letter or one part of the birth date."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return md.missed_death_candidates(owners, deaths, as_of, min_age)


def heir_candidates(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Living owners who share a deceased sole owner's surname and a municipality: first contacts for a succession."""
    return su.heir_candidates(*_t(spark, tables_dir, "owners", "deaths", "parcel_accounts", "premises"), as_of)


def ended_usufructs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts still shown as split though all usufruct holders have died."""
    return su.ended_usufructs(*_t(spark, tables_dir, "owners", "deaths", "parcel_accounts", "premises"))


def deceased_joint_property(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, output_path: str | None = None
) -> DataFrame:
    """Parcels and lots of joint accounts whose owners have all died; written as a table when ``output_path`` is given."""
    tables = _t(spark, tables_dir, "owners", "deaths", "parcel_accounts", "parcels", "premises", "lots", "communes")
    return _layer(spark, su.deceased_joint_property(*tables, as_of), output_path)


def estate_inventories(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """All parcels and units under each deceased person, across sole and joint accounts: the basis of a succession file."""
    return su.estate_inventories(*_t(spark, tables_dir, "owners", "deaths", "parcel_accounts", "premises"), as_of)


def reviewed_property_layer(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, output_path: str | None = None
) -> DataFrame:
    """Parcels and lots of deceased sole owners after clerks' checks; written as a table when ``output_path`` is given."""
    tables = _t(spark, tables_dir, "owners", "deaths", "link_checks", "parcel_accounts", "parcels", "premises", "lots", "communes")
    return _layer(spark, lc.reviewed_property_layer(*tables, as_of), output_path)


def deceased_land_grid(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, cell_size: float = 1000.0, output_path: str | None = None
) -> DataFrame:
    """Share of land held by deceased sole owners per grid square; written as a table when ``output_path`` is given."""
    (parcels,) = _t(spark, tables_dir, "parcels")
    return _layer(spark, lg.deceased_land_grid(parcels, deceased_owner_parcels(spark, tables_dir, as_of), cell_size), output_path)


def web_map_features(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, output_path: str | None = None
) -> DataFrame:
    """The parcel layer as GeoJSON features; also written as text files, one feature a line, when ``output_path`` is given."""
    features = ly.web_map_features(deceased_owner_parcels(spark, tables_dir, as_of))
    if output_path is not None:
        features = materialize(features)
        features.select("feature").write.text(output_path)
    return features


def match_confidence_labels(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Owner-to-death links that clerks have judged to be the same person or a namesake."""
    return lc.match_confidence_labels(*_t(spark, tables_dir, "owners", "deaths", "link_checks"), as_of)


def match_confidence_precision(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Precision and recall of the match model on checked links, to choose a score to trust."""
    return lc.match_confidence_precision(*_t(spark, tables_dir, "owners", "deaths", "link_checks"), as_of)


# ------------------------------------------------------------ register audits


def death_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows and distinct records per month of death."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return rg.death_month_counts(deaths)


def late_death_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows delivered more than a year after the death."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return rg.late_death_declarations(deaths)


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per delivery: size, arrival span, late and unusable rows."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return rg.delivery_summary(deaths)


def death_register_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows occurring more than once with every column equal."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return rg.death_register_duplicates(deaths)


def death_register_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register reduced to the latest version of each record, with its row count."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return rg.latest_versions(deaths)


def deaths_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register birth and death dates counted by how usable they are."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return rg.deaths_date_quality(deaths)


def deaths_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Register rows that can never link, with the reason; written when ``output_path`` is given."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return _quarantine(spark, rg.deaths_quarantine(deaths), output_path)


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile delivery delay per arrival year."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return rg.delivery_lag_quantiles(deaths)


def surname_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most frequent normalised register surnames."""
    (deaths,) = _t(spark, tables_dir, "deaths")
    return rg.surname_heavy_hitters(deaths)


# ------------------------------------------------------------- cadastre audits


def parcel_geometry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels per WKB geometry kind and byte order, with byte totals."""
    (parcels,) = _t(spark, tables_dir, "parcels")
    return cd.parcel_geometry_profile(parcels)


def geometry_rejects(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Parcels whose geometry no layer accepts; written when ``output_path`` is given."""
    (parcels,) = _t(spark, tables_dir, "parcels")
    return _quarantine(spark, cd.geometry_rejects(parcels), output_path)


def multipolygon_parcels(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every acceptable parcel with its geometry promoted to MultiPolygon."""
    (parcels,) = _t(spark, tables_dir, "parcels")
    return _layer(spark, cd.multipolygon_parcels(parcels), output_path)


def parcel_search_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search text and section identifier for every parcel of a listed municipality."""
    parcels, communes = _t(spark, tables_dir, "parcels", "communes")
    return cd.parcel_search_labels(parcels, communes)


def section_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cadastral sections per municipality with their parcel counts."""
    parcels, communes = _t(spark, tables_dir, "parcels", "communes")
    return cd.section_index(parcels, communes)


def premises_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal-style address line for every built unit."""
    (premises,) = _t(spark, tables_dir, "premises")
    return cd.premises_addresses(premises)


def dwelling_stock_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Houses, flats, other and social units per municipality."""
    premises, communes = _t(spark, tables_dir, "premises", "communes")
    return cd.dwelling_stock_by_commune(premises, communes)


def lots_per_unit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built units by type and by how many lots they carry."""
    premises, lots = _t(spark, tables_dir, "premises", "lots")
    return cd.lots_per_unit_profile(premises, lots)


def premises_parcel_owner_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built units owned by another account than their parcel."""
    premises, parcel_accounts = _t(spark, tables_dir, "premises", "parcel_accounts")
    return cd.premises_parcel_owner_mismatch(premises, parcel_accounts)


def premises_per_owner_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred accounts holding the most built units, ranked."""
    (premises,) = _t(spark, tables_dir, "premises")
    return cd.premises_per_owner_top(premises)


def parcels_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land held per account: parcels, area, built parcels and municipalities."""
    (parcel_accounts,) = _t(spark, tables_dir, "parcel_accounts")
    return cd.parcels_per_owner(parcel_accounts)


def referential_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the layers' inner joins drop because a reference is missing, per check."""
    premises, lots, parcels, parcel_accounts, owners, communes = _t(
        spark, tables_dir, "premises", "lots", "parcels", "parcel_accounts", "owners", "communes"
    )
    return cd.referential_gaps(premises, lots, parcels, parcel_accounts, owners, communes)


# --------------------------------------------------------------- owner audits


def account_ownership_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by number of owner rows, with repeated rows and person-only counts."""
    (owners,) = _t(spark, tables_dir, "owners")
    return op.account_ownership_profile(owners)


def owner_name_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person names that will match too much or too little, per column and category."""
    (owners,) = _t(spark, tables_dir, "owners")
    return op.owner_name_quality(owners)


def owners_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner birth dates by usability, per person or legal-body kind."""
    (owners,) = _t(spark, tables_dir, "owners")
    return op.owners_date_quality(owners)


def owner_age_quantiles_by_department(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate age percentiles of sole owners per department."""
    (owners,) = _t(spark, tables_dir, "owners")
    return op.owner_age_quantiles_by_department(owners, as_of)


# -------------------------------------------------------------- layer refresh


def lot_layer_refresh(
    spark: SparkSession, tables_dir: str, as_of_a: date = lr.DEFAULT_AS_OF_A, as_of_b: date = DEFAULT_AS_OF,
    layer_path: str | None = None,
) -> DataFrame:
    """Changes from the lot layer at ``as_of_a`` to the one at ``as_of_b``.

    With ``layer_path``, the new layer is merged into that layer table
    (seeded with the ``as_of_a`` layer when empty) and the changes are taken
    against the table's current content.
    """
    lots, premises, owners, deaths, parcels, communes = _t(
        spark, tables_dir, "lots", "premises", "owners", "deaths", "parcels", "communes"
    )
    if layer_path is None:
        return rf.lot_layer_refresh(lots, premises, owners, deaths, parcels, communes, as_of_a, as_of_b)
    acc_a, acc_b = rf.accounts_at_dates(owners, deaths, (as_of_a, as_of_b))
    table = VersionedTable(spark, layer_path, rf.LOT_KEYS)
    if table.latest_version() is None:
        table.replace(ly.lot_layer_rows(lots, premises, acc_a, parcels, communes), 0)
    return rf.merge_layer(table, ly.lot_layer_rows(lots, premises, acc_b, parcels, communes), rf.LOT_TRACKED)


def parcel_layer_refresh(
    spark: SparkSession, tables_dir: str, as_of_a: date = lr.DEFAULT_AS_OF_A, as_of_b: date = DEFAULT_AS_OF,
    layer_path: str | None = None,
) -> DataFrame:
    """Changes from the parcel layer at ``as_of_a`` to the one at ``as_of_b``."""
    parcel_accounts, parcels, owners, deaths, communes = _t(
        spark, tables_dir, "parcel_accounts", "parcels", "owners", "deaths", "communes"
    )
    if layer_path is None:
        return rf.parcel_layer_refresh(parcel_accounts, parcels, owners, deaths, communes, as_of_a, as_of_b)
    acc_a, acc_b = rf.accounts_at_dates(owners, deaths, (as_of_a, as_of_b))
    table = VersionedTable(spark, layer_path, rf.PARCEL_KEYS)
    if table.latest_version() is None:
        table.replace(ly.parcel_layer_rows(parcel_accounts, parcels, acc_a, communes), 0)
    new = ly.parcel_layer_rows(parcel_accounts, parcels, acc_b, communes)
    return rf.merge_layer(table, new, rf.PARCEL_TRACKED)


def owner_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner rows grouped into probable persons by birth date and contained names."""
    (owners,) = _t(spark, tables_dir, "owners")
    return cl.owner_identity_clusters(owners)


def match_confidence_model(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every link with its evidence, match weight and match probability."""
    owners, deaths = _t(spark, tables_dir, "owners", "deaths")
    return sc.match_confidence(owners, deaths, as_of)


def conform_sources(spark: SparkSession, tables_dir: str, mappings: dict | None = None) -> DataFrame:
    """Read each table in its own layout and check how it converts to the declared layout.

    ``mappings`` maps a table name to {declared column: source column or SQL
    expression}. Returns one line per table and declared column: rows, values
    after conversion, and values that the declared type can't hold, so a wrong
    mapping shows before any report runs on it. ``conform_source`` gives the
    converted tables themselves. Clerks' checks are left out where no such
    table exists.
    """
    names = ("owners", "deaths", "communes", "parcels", "parcel_accounts", "premises", "lots")
    sources = {n: spark.read.parquet(table_path(tables_dir, n)) for n in names}
    try:
        sources["link_checks"] = spark.read.parquet(table_path(tables_dir, "link_checks"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return conform_profile(sources, mappings)


def vacancy_signals(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Units of deceased sole owners with their last transfer and whether it follows the death."""
    premises, owners, deaths = _t(spark, tables_dir, "premises", "owners", "deaths")
    return ly.vacancy_signals(premises, owners, deaths, as_of)


def publish_layers(
    spark: SparkSession, tables_dir: str, output_dir: str, as_of: date = DEFAULT_AS_OF,
    partition_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """Write the lot and parcel layers of one reference date from a single linkage.

    The matched accounts are computed once and checkpointed, then both layers
    are built from them and written under ``output_dir`` as the new version
    of each layer table. Returns one line per layer with its row count.
    """
    from vacantia.session import materialize

    lots, premises, owners, deaths, parcels, communes, parcel_accounts = _t(
        spark, tables_dir, "lots", "premises", "owners", "deaths", "parcels", "communes", "parcel_accounts"
    )
    accounts = materialize(ly.matched_accounts(owners, deaths, as_of))
    root = output_dir.rstrip("/")
    lot_rows = ly.lot_layer_rows(lots, premises, accounts, parcels, communes).orderBy(
        F.col("date_deces").asc_nulls_last(), "id_local", "klot"
    )
    layers = {
        "deceased_owner_lots": lot_rows,
        "deceased_owner_parcels": ly.parcel_layer_rows(parcel_accounts, parcels, accounts, communes),
    }
    out = None
    for name, df in layers.items():
        write_layer(df, f"{root}/{name}", partition_by=list(partition_by) if partition_by else None)
        line = read_layer(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("layer"), "rows"
        )
        out = line if out is None else out.unionByName(line)
    return out
