"""What follows from a death beyond the sole-owner layers: heirs to ask, usufructs that ended, joint property."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import completed_years, parse_dmy, parse_iso, years_before
from vacantia.functions.geometry import require_multipolygon
from vacantia.functions.labels import is_dwelling
from vacantia.functions.names import has_wildcard, normalise
from vacantia.operators.joins import bounded_broadcast
from vacantia.operators.linkage import link_owners_to_deaths, plausible_age
from vacantia.operators.owners import sole_owners
from vacantia.plans.linkage_reports import joint_account_deaths
from vacantia.plans.register import RECORD_KEY, latest_versions
from vacantia.session import materialize

USUFRUCT, BARE_OWNERSHIP = "U", "N"
NATURAL_PERSON = "1"
OWNER_ROW = ("id_dnupro", "dnomlp", "dprnlp", "jdatnss")
#: An account with more municipalities than this doesn't carry their list with each of them.
LISTED_COMMUNES = 20
#: Deceased owners of one surname and municipality that a task pairs with candidates.
PART_DECEASED = 1_000


def _holdings(parcel_accounts: DataFrame, premises: DataFrame) -> DataFrame:
    """Each account with each municipality where it holds property; ``communes`` lists them all, but is null for the largest holders."""
    held = parcel_accounts.select("id_dnupro", "id_com").union(premises.select("id_dnupro", "id_com")).where(
        "id_dnupro is not null and id_com is not null")
    lists = held.groupBy("id_dnupro").agg(F.collect_set("id_com").alias("_all"))
    return lists.select(
        "id_dnupro", F.explode("_all").alias("id_com"), F.when(F.size("_all") <= LISTED_COMMUNES, F.col("_all")).alias("communes"))


def heir_candidates(
    owners: DataFrame, deaths: DataFrame, parcel_accounts: DataFrame, premises: DataFrame, as_of: date
) -> DataFrame:
    """Living persons with a deceased sole owner's surname and property in a municipality where the deceased holds some.

    Surname and municipality are one join key, so the holders of a common
    surname meet only where they own property. There may be far more pairs
    than owners, so all that concerns one person is settled before persons
    are paired, and pairs leave the join as they are found. Two accounts that
    share several municipalities are paired in the first one only; pairs with
    one of the few accounts too large for that are counted afterwards.
    """
    sole = sole_owners(owners, as_of, columns=("dnomlp", "dprnlp", "jdatnss")).where(plausible_age("age"))
    links = link_owners_to_deaths(
        sole, deaths, owner_carry=("id_dnupro", "dnomlp"), death_carry=("date_deces",), block_owners=owners)
    dead = links.groupBy("id_dnupro", normalise("dnomlp").alias("surname")).agg(F.max("date_deces").alias("date_deces")).where(
        (F.col("surname") != "") & ~has_wildcard("surname"))
    held = materialize(_holdings(parcel_accounts, premises))
    place = ["surname", "id_com"]
    left = materialize(dead.join(held, "id_dnupro"))
    # The deceased of a crowded place are divided into parts, and each part meets all candidates.
    parts = left.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / PART_DECEASED).cast("int").alias("_parts"))

    persons = owners.where((F.col("gtoper") == NATURAL_PERSON) & F.col("id_dnupro").isNotNull()).select(*OWNER_ROW).distinct()
    near = materialize(persons.withColumn("surname", normalise("dnomlp")).join(held, "id_dnupro").join(parts, place))
    asked = near.select(*OWNER_ROW).distinct()
    died = link_owners_to_deaths(asked, deaths, owner_carry=OWNER_ROW, death_carry=()).distinct()
    # Rows with a null name or birth date link to no death, so plain equality finds all that do.
    heirs = near.join(died, list(OWNER_ROW), "left_anti").select(
        *place, F.col("id_dnupro").alias("heir_account"), *OWNER_ROW[1:], F.col("communes").alias("_heir_communes"),
        F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    parted = left.join(parts, place).withColumn("_part", F.pmod(F.xxhash64("id_dnupro"), F.col("_parts")).cast("int")).drop("_parts")
    pairs = parted.join(heirs, [*place, "_part"]).where("id_dnupro != heir_account")

    row = ("id_dnupro", "date_deces", "heir_account", *OWNER_ROW[1:])
    listed = F.col("communes").isNotNull() & F.col("_heir_communes").isNotNull()
    common = F.array_intersect("communes", "_heir_communes")
    single = (F.size("communes") == 1) | (F.size("_heir_communes") == 1)
    once = pairs.where(listed & (single | (F.array_min(common) == F.col("id_com")))).select(
        *row, F.when(single, 1).otherwise(F.size(common)).cast("long").alias("shared_communes"))
    return once.union(pairs.where(~listed).groupBy(*row).agg(F.count(F.lit(1)).alias("shared_communes")))


def ended_usufructs(owners: DataFrame, deaths: DataFrame, parcel_accounts: DataFrame, premises: DataFrame) -> DataFrame:
    """Accounts whose usufruct holders have all died while a bare owner lives, with what they hold.

    Equal rows link alike, so each is linked once and counted as often as it
    occurs. Only accounts that have both rights are linked at all.
    """
    rows = owners.where(F.col("id_dnupro").isNotNull() & F.col("ccodro").isin(USUFRUCT, BARE_OWNERSHIP)).groupBy(
        *OWNER_ROW, "ccodro").agg(F.count(F.lit(1)).alias("times"))
    split = rows.groupBy("id_dnupro").agg(F.count_distinct("ccodro").alias("rights")).where("rights = 2")
    rows = rows.join(split, "id_dnupro", "left_semi").withColumn("row", F.struct(*OWNER_ROW[1:], "ccodro"))
    links = link_owners_to_deaths(rows, deaths, owner_carry=("id_dnupro", "row", "times"), death_carry=("date_deces",))
    unlinked = rows.select("id_dnupro", "row", "times", F.lit(None).cast("string").alias("date_deces"), F.lit(False).alias("linked"))
    each = unlinked.union(links.withColumn("linked", F.lit(True))).groupBy("id_dnupro", "row", "times").agg(
        F.max("date_deces").alias("date_deces"), F.bool_or("linked").alias("linked"))
    usufruct, bare = (F.col("row.ccodro") == right for right in (USUFRUCT, BARE_OWNERSHIP))

    def times(which) -> F.Column:
        return F.sum(F.when(which, F.col("times")).otherwise(0)).cast("long")

    ended = each.groupBy("id_dnupro").agg(
        times(usufruct).alias("usufruct_rows"), times(usufruct & ~F.col("linked")).alias("_living"),
        times(bare & ~F.col("linked")).alias("living_bare_owners"), F.max(F.when(usufruct, F.col("date_deces"))).alias("latest_death"),
    ).where("_living = 0 and living_bare_owners > 0").drop("_living")
    land = parcel_accounts.groupBy("id_dnupro").agg(F.count(F.lit(1)).alias("parcel_count"))
    built = premises.groupBy("id_dnupro").agg(F.count(F.lit(1)).alias("premises_count"), F.sum("dvltrt").alias("rental_value"))
    holdings = ("parcel_count", "premises_count", "rental_value")
    return ended.join(land, "id_dnupro", "left").join(built, "id_dnupro", "left").select(
        *ended.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in holdings])


def deceased_joint_accounts(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Joint accounts whose owners have all died, each of a plausible age."""
    age = completed_years(parse_dmy("jdatnss"), as_of)
    plausible = owners.groupBy("id_dnupro").agg(F.bool_and(F.coalesce(plausible_age(age), F.lit(False))).alias("_all")).where("_all")
    joint = joint_account_deaths(owners, deaths, as_of).where("all_linked").join(plausible, "id_dnupro", "left_semi")
    over = F.coalesce(parse_iso("latest_death") < years_before(as_of, 30), F.lit(False))
    return joint.select("id_dnupro", "owner_rows", "latest_death", over.alias("over_thirty_years"))


def account_property(
    accounts: DataFrame, parcel_accounts: DataFrame, parcels: DataFrame, premises: DataFrame, lots: DataFrame, communes: DataFrame,
    context: str,
) -> DataFrame:
    """One row for each parcel and each co-ownership lot of ``accounts``, with that account's columns.

    Fails, naming ``context``, if an outline isn't a 2D Polygon or MultiPolygon.
    """
    land = parcel_accounts.select("id_dnupro", F.lit("parcel").alias("kind"), F.col("id_par").alias("id"), "id_par").join(accounts, "id_dnupro").join(
        parcels.select("id_par", "id_com", "geom"), "id_par")
    units = premises.where(is_dwelling("dteloc")).select("id_dnupro", "id_local", "id_par", "id_com").join(accounts, "id_dnupro")
    flats = lots.select("id_local", F.lit("lot").alias("kind"), F.col("klot").alias("id")).join(units, "id_local").drop("id_local").join(
        parcels.select("id_par", "geom"), "id_par")
    names = bounded_broadcast(communes.select("id_com", F.col("texte").alias("commune")))
    return land.unionByName(flats).join(names, "id_com").select(
        "kind", "id", "id_par", "id_dnupro", "id_com", "commune", *[c for c in accounts.columns if c != "id_dnupro"],
        require_multipolygon("geom", context).alias("geom"))


def deceased_joint_property(
    owners: DataFrame, deaths: DataFrame, parcel_accounts: DataFrame, parcels: DataFrame, premises: DataFrame, lots: DataFrame,
    communes: DataFrame, as_of: date,
) -> DataFrame:
    """One row for each parcel and each co-ownership lot of the accounts in ``deceased_joint_accounts``."""
    accounts = materialize(deceased_joint_accounts(owners, deaths, as_of))
    return account_property(accounts, parcel_accounts, parcels, premises, lots, communes, "joint property layer")


def estate_inventories(
    owners: DataFrame, deaths: DataFrame, parcel_accounts: DataFrame, premises: DataFrame, as_of: date
) -> DataFrame:
    """One row for each deceased person and each parcel or unit on an account, sole or joint, where the person is an owner.

    A person is a death record in its latest version. ``rights`` lists what
    the person holds in the account, and ``other_owners`` counts the owner
    rows of the account that aren't the person's. Repeated owner rows and
    death records change nothing.
    """
    persons = latest_versions(deaths).select(*RECORD_KEY, "date_deces")
    held_by = owners.where(F.col("id_dnupro").isNotNull()).distinct()
    of_age = held_by.where(plausible_age(completed_years(parse_dmy("jdatnss"), as_of)))
    links = link_owners_to_deaths(
        of_age, persons, owner_carry=("id_dnupro", "ccodro"), death_carry=persons.columns, block_owners=owners)
    estates = materialize(links.groupBy(*persons.columns, "id_dnupro").agg(
        F.array_join(F.array_sort(F.collect_set("ccodro")), ",").alias("rights"), F.count(F.lit(1)).alias("own_rows")))
    # Only accounts of the deceased are counted and looked up.
    accounts = held_by.join(estates.select("id_dnupro").distinct(), "id_dnupro", "left_semi").groupBy("id_dnupro").agg(
        F.count(F.lit(1)).alias("all_rows"))
    none = F.lit(None).cast("long")
    held = parcel_accounts.select("id_dnupro", F.lit("parcel").alias("kind"), F.col("id_par").alias("id"), "id_com",
                                  F.col("dcntpa").alias("area"), none.alias("rental_value")).union(
        premises.select("id_dnupro", F.lit("unit"), "id_local", "id_com", none, "dvltrt"))
    return estates.join(accounts, "id_dnupro").join(held, "id_dnupro").select(
        *persons.columns, "kind", "id", "id_com", "id_dnupro", "rights", (F.col("all_rows") - F.col("own_rows")).alias("other_owners"),
        "area", "rental_value")
