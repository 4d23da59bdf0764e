"""Reports built on the owner-to-death linkage.

Every function takes DataFrames and returns a lazy DataFrame; nothing is
collected. Functions that only need part of the owners (elderly owners,
joint accounts) filter before linking, so the expensive join sees only the
rows that can reach the output.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import ZERO_PARTS_FIRST, parse_dmy, parse_iso
from vacantia.functions.labels import count_if, in_succession
from vacantia.functions.names import normalise
from vacantia.operators.linkage import (
    DEATH_RECORD,
    FLAGS,
    death_links,
    death_summary,
    flags_false_when_null,
    link_owners_to_deaths,
    plausible_age,
    summarise_links,
    summarise_links_at,
)
from vacantia.operators.owners import sole_owners
from vacantia.session import materialize

DEFAULT_RECEIVED_BEFORE = datetime(2025, 1, 1, tzinfo=timezone.utc)
DEFAULT_AS_OF_A = date(2025, 1, 1)


def death_flag_counts(summary: DataFrame) -> DataFrame:
    """Accounts per combination of the three flags, NULL being its own value."""
    return summary.groupBy(*FLAGS).agg(
        F.count(F.lit(1)).alias("accounts"), count_if(F.col("date_deces").isNull()).alias("no_death_date")
    )


def flag_transitions(owners: DataFrame, deaths: DataFrame, as_of_a: date, as_of_b: date) -> DataFrame:
    """Accounts whose flag triple differs between two reference dates.

    Which pairs link does not depend on the reference date, so the linkage
    runs once and both flag sets come out of one aggregation.
    """
    sole = sole_owners(owners, as_of_b, columns=("dnomlp", "dprnlp", "jdatnss"))
    links = link_owners_to_deaths(sole, deaths, owner_carry=("id_dnupro",), death_carry=("date_deces",),
                                  block_owners=owners)
    both = summarise_links_at(links, (as_of_a, as_of_b))
    differs = reduce(or_, [~F.col(f"{f}_0").eqNullSafe(F.col(f"{f}_1")) for f in FLAGS])
    return both.where(differs).select(
        "id_dnupro", *[F.col(f"{f}_{i}").alias(f"{f}_{name}") for i, name in enumerate("ab") for f in FLAGS])


def death_summary_as_received(
    owners: DataFrame, deaths: DataFrame, as_of: date, received_before: datetime
) -> DataFrame:
    """The summary as it stood when only earlier deliveries were known."""
    known = deaths.where(F.col("received_at") < F.lit(received_before))
    return death_summary(sole_owners(owners, as_of), known, as_of, block_owners=owners)


def implausible_age_owners(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Matched accounts dropped by the reports because the age is implausible."""
    sole = sole_owners(owners, as_of, columns=("dnomlp", "dprnlp", "jdatnss"))
    sole = sole.where((F.col("age") <= 1) | (F.col("age") >= 200))
    links = link_owners_to_deaths(
        sole, deaths, owner_carry=("id_dnupro", "age", "jdatnss"), death_carry=("date_deces",)
    )
    return links.groupBy("id_dnupro", "jdatnss", "age").agg(F.max("date_deces").alias("date_deces"))


def unmatched_elderly_owners(owners: DataFrame, deaths: DataFrame, as_of: date, min_age: int = 100) -> DataFrame:
    """Very old sole owners with no linking death record."""
    elderly = sole_owners(owners, as_of, columns=("dnomlp", "dprnlp", "jdatnss")).where(
        (F.col("age") >= min_age) & (F.col("age") < 200)
    )
    matched = link_owners_to_deaths(elderly, deaths, owner_carry=("id_dnupro",), death_carry=())
    return elderly.join(matched, "id_dnupro", "left_anti").select("id_dnupro", "dnomlp", "dprnlp", "jdatnss", "age")


def succession_triage(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Matched accounts with their recorded legal status."""
    sole = sole_owners(owners, as_of).where(plausible_age("age"))
    links = link_owners_to_deaths(
        sole, deaths, owner_carry=("id_dnupro", "age", "ccodem"), death_carry=("date_deces",)
    )
    summary = flags_false_when_null(summarise_links(links, as_of, keys=("id_dnupro", "age", "ccodem")))
    return summary.select(
        "id_dnupro", "age", "date_deces", "ccodem", in_succession("ccodem").alias("in_succession"), *FLAGS
    )


def _record() -> F.Column:
    return F.struct(*[F.col(c) for c in DEATH_RECORD])


def namesake_risk(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Per matched account: links, distinct records and accounts sharing them.

    ``other_accounts`` counts the distinct other accounts linked to any of the
    account's records. For an account with a single distinct record that is
    the record's account count minus one, so no pairs are formed. Only
    accounts with several distinct records need the union of account sets;
    for them the distinct (account, other account) pairs are formed from
    their own records, which bounds the work by those accounts' links rather
    than by the square of a popular record's accounts.
    """
    # The links are read four times below; they are few next to the inputs,
    # so they are written once instead of re-running the linkage each time.
    links = materialize(
        death_links(sole_owners(owners, as_of), deaths, block_owners=owners).withColumn("_rec", _record())
    )
    per_account = links.groupBy("id_dnupro").agg(
        F.count(F.lit(1)).alias("linked_rows"),
        F.count_distinct("_rec").alias("distinct_records"),
        F.count_distinct("date_deces").alias("distinct_deaths"),
    )
    acc_rec = links.select("id_dnupro", "_rec").distinct()
    rec_size = acc_rec.groupBy("_rec").agg(F.count(F.lit(1)).alias("_rec_accounts"))
    single = (
        per_account.where(F.col("distinct_records") == 1)
        .join(acc_rec, "id_dnupro")
        .join(rec_size, "_rec")
        .select("id_dnupro", (F.col("_rec_accounts") - 1).alias("other_accounts"))
    )
    multi_acc = per_account.where(F.col("distinct_records") > 1).select("id_dnupro")
    multi_rec = acc_rec.join(multi_acc, "id_dnupro", "left_semi")
    others = acc_rec.select(F.col("_rec"), F.col("id_dnupro").alias("_other"))
    multi = (
        multi_rec.join(others, "_rec")
        .where(F.col("_other") != F.col("id_dnupro"))
        .groupBy("id_dnupro")
        .agg(F.count_distinct("_other").alias("other_accounts"))
    )
    other = single.unionByName(multi)
    return (
        per_account.join(other, "id_dnupro", "left")
        .select(
            "id_dnupro",
            "linked_rows",
            "distinct_records",
            F.coalesce("other_accounts", F.lit(0)).cast("long").alias("other_accounts"),
            "distinct_deaths",
        )
    )


def death_records_multi_owner(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Register records linked to two or more sole-owner accounts."""
    links = death_links(sole_owners(owners, as_of), deaths, block_owners=owners)
    return (
        links.groupBy(*DEATH_RECORD)
        .agg(
            F.count_distinct("id_dnupro").alias("accounts"),
            F.min("id_dnupro").alias("min_account"),
            F.max("id_dnupro").alias("max_account"),
        )
        .where(F.col("accounts") >= 2)
    )


def joint_account_deaths(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Accounts with several owner rows and how many of those rows link.

    Identical rows link identically, so rows are collapsed to distinct
    (account, names, birth date) variants with a multiplicity before linking;
    repeated rows still count once each.
    """
    keyed = owners.where(F.col("id_dnupro").isNotNull())
    variants = keyed.groupBy("id_dnupro", "dnomlp", "dprnlp", "jdatnss").agg(F.count(F.lit(1)).alias("_m"))
    acc = variants.groupBy("id_dnupro").agg(F.sum("_m").alias("owner_rows")).where(F.col("owner_rows") >= 2)
    joint = variants.join(acc, "id_dnupro", "left_semi").withColumn("_v", F.struct("dnomlp", "dprnlp", "jdatnss"))
    links = link_owners_to_deaths(joint, deaths, owner_carry=("id_dnupro", "_v", "_m"), death_carry=("date_deces",))
    per_variant = links.groupBy("id_dnupro", "_v", "_m").agg(F.max("date_deces").alias("_latest"))
    per_account = per_variant.groupBy("id_dnupro").agg(
        F.sum("_m").alias("linked_rows"), F.max("_latest").alias("latest_death")
    )
    return per_account.join(acc, "id_dnupro").select(
        "id_dnupro",
        F.col("owner_rows").cast("long").alias("owner_rows"),
        F.col("linked_rows").cast("long").alias("linked_rows"),
        (F.col("linked_rows") == F.col("owner_rows")).alias("all_linked"),
        "latest_death",
    )


def duplicate_row_accounts(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Accounts excluded only because their single owner row was entered twice."""
    keyed = owners.where(F.col("id_dnupro").isNotNull())
    everything = F.struct(*[F.col(c) for c in keyed.columns])
    dup = (
        keyed.groupBy("id_dnupro")
        .agg(
            F.count(F.lit(1)).alias("owner_rows"),
            F.count_distinct(everything).alias("_variants"),
            F.first(F.struct("dnomlp", "dprnlp", "jdatnss")).alias("_row"),
        )
        .where((F.col("owner_rows") >= 2) & (F.col("_variants") == 1))
        .select("id_dnupro", "owner_rows", "_row.*")
    )
    linked = link_owners_to_deaths(dup, deaths, owner_carry=("id_dnupro",), death_carry=()).distinct()
    return dup.join(linked.withColumn("would_link", F.lit(True)), "id_dnupro", "left").select(
        "id_dnupro", "owner_rows", "dnomlp", "dprnlp", "jdatnss",
        F.coalesce("would_link", F.lit(False)).alias("would_link"),
    )


def linkage_variant_comparison(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Pairs, accounts and records found by the strict linkage and each variant."""
    sole = sole_owners(owners, as_of)
    variants = {
        "strict": death_links(sole, deaths, block_owners=owners),
        "skip_blank": death_links(sole, deaths, skip_blank=True, block_owners=owners),
        "zero_parts_first": death_links(sole_owners(owners, as_of, zero_parts=ZERO_PARTS_FIRST), deaths,
                                        zero_parts=ZERO_PARTS_FIRST, block_owners=owners),
        "folded": death_links(sole, deaths, fold=True, block_owners=owners),
    }
    out = None
    for name, links in variants.items():
        agg = links.agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct("id_dnupro").alias("accounts"),
            F.count_distinct(_record()).alias("records"),
        ).select(F.lit(name).alias("variant"), "pairs", "accounts", "records")
        out = agg if out is None else out.unionByName(agg)
    return out


def birth_date_collisions(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Size of each birth-date block of the linkage."""
    o = (
        sole_owners(owners, as_of, columns=("jdatnss",))
        .select(parse_dmy("jdatnss").alias("birth_date"))
        .where(F.col("birth_date").isNotNull())
        .groupBy("birth_date")
        .agg(F.count(F.lit(1)).alias("owners"))
    )
    d = (
        deaths.where(~F.col("date_naissance").eqNullSafe("0--"))
        .select(parse_iso("date_naissance").alias("birth_date"))
        .where(F.col("birth_date").isNotNull())
        .groupBy("birth_date")
        .agg(F.count(F.lit(1)).alias("deaths"))
    )
    return o.join(d, "birth_date").select(
        "birth_date", "owners", "deaths", (F.col("owners") * F.col("deaths")).alias("candidate_pairs")
    )


def persons_with_several_accounts(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """People found under several accounts, with how many are sole and matched."""
    persons = (
        owners.where((F.col("gtoper") == "1") & F.col("id_dnupro").isNotNull())
        .select(
            normalise("dnomlp").alias("surname"),
            normalise("dprnlp").alias("given_names"),
            parse_dmy("jdatnss").alias("birth_date"),
            "id_dnupro",
        )
        .where(
            (F.col("surname") != "") & (F.col("given_names") != "") & F.col("birth_date").isNotNull()
        )
        .distinct()
    )
    key = ("surname", "given_names", "birth_date")
    several = persons.groupBy(*key).agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= 2)
    candidates = persons.join(several.select(*key), list(key), "left_semi")
    sole = sole_owners(owners, as_of)
    sole_ids = sole.select("id_dnupro", F.lit(True).alias("_sole"))
    matched = death_summary(sole, deaths, as_of, block_owners=owners).select(
        "id_dnupro", F.lit(True).alias("_matched")
    )
    flagged = candidates.join(sole_ids, "id_dnupro", "left").join(matched, "id_dnupro", "left")
    return flagged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("accounts"),
        count_if(F.col("_sole")).alias("sole_accounts"),
        count_if(F.col("_matched")).alias("matched_accounts"),
    )


__all__ = [
    "DEFAULT_AS_OF_A",
    "DEFAULT_RECEIVED_BEFORE",
    "birth_date_collisions",
    "death_flag_counts",
    "death_records_multi_owner",
    "death_summary_as_received",
    "duplicate_row_accounts",
    "flag_transitions",
    "implausible_age_owners",
    "joint_account_deaths",
    "linkage_variant_comparison",
    "namesake_risk",
    "persons_with_several_accounts",
    "succession_triage",
    "unmatched_elderly_owners",
]
