"""Clerks' checks of owner-to-death links, and how the match model does on them."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.linkage import deceased_accounts, flags_false_when_null, link_owners_to_deaths, summarise_links
from vacantia.operators.owners import sole_owners
from vacantia.plans.scoring import apply_model, fit_em, link_features
from vacantia.plans.successions import account_property
from vacantia.session import materialize

SAME_PERSON, NAMESAKE = "S", "N"
RECORD = ("nom", "prenom", "date_naissance", "lieu_deces", "num_acte")
LINK = ("id_dnupro", *RECORD)
THRESHOLDS = range(0, 100, 10)


def join_links(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the six values of a link, nulls being equal; the columns of ``left``, then the others of ``right``."""
    other = right.select(*[F.col(c).alias(f"_{c}") if c in LINK else F.col(c) for c in right.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINK])
    return left.join(other, same, how).drop(*[f"_{c}" for c in LINK])


def latest_verdicts(link_checks: DataFrame) -> DataFrame:
    """(link, same_person, checked_at): the latest deciding verdict on each link, unless equally late ones disagree."""
    last = {name: F.max(F.when(F.col("verdict") == verdict, F.col("checked_at"))).alias(name)
            for name, verdict in (("_same", SAME_PERSON), ("_other", NAMESAKE))}
    decided = link_checks.where(F.col("verdict").isin(SAME_PERSON, NAMESAKE)).groupBy(*LINK).agg(*last.values())
    return decided.where(~F.col("_same").eqNullSafe(F.col("_other"))).select(
        *LINK, F.coalesce(F.col("_same") > F.col("_other"), F.col("_same").isNotNull()).alias("same_person"),
        F.greatest("_same", "_other").alias("checked_at"))


def match_confidence_labels(owners: DataFrame, deaths: DataFrame, link_checks: DataFrame, as_of: date) -> DataFrame:
    """Present links that clerks have decided on. Only accounts with a decision are linked."""
    verdicts = latest_verdicts(link_checks)
    sole = sole_owners(owners, as_of).join(verdicts.select("id_dnupro").distinct(), "id_dnupro", "left_semi")
    links = link_owners_to_deaths(sole, deaths, owner_carry=("id_dnupro",), death_carry=RECORD).distinct()
    return join_links(links, verdicts).select(*LINK, "same_person", "checked_at")


def match_confidence_precision(owners: DataFrame, deaths: DataFrame, link_checks: DataFrame, as_of: date) -> DataFrame:
    """Precision and recall of the match model at ten thresholds, counted in one pass over the labelled links.

    The model is fitted without the checks. Of several scores of one link the
    greatest counts.
    """
    features = materialize(link_features(owners, deaths, as_of, carry=("lieu_deces", "num_acte")))
    scores = apply_model(features, fit_em(features)).groupBy(*LINK).agg(F.max("match_probability").alias("score"))
    labelled = join_links(match_confidence_labels(owners, deaths, link_checks, as_of), scores, "left").select(
        "same_person", F.coalesce("score", F.lit(0.0)).alias("score"))
    same = F.col("same_person")
    counts = labelled.agg(F.count_if(same).alias("all_same"), F.array(*[
        F.struct(F.lit(t).cast("long").alias("threshold_percent"), F.count_if(F.col("score") >= t / 100).alias("kept"),
                 F.count_if((F.col("score") >= t / 100) & same).alias("same_person")) for t in THRESHOLDS]).alias("rows"))
    ratio = {"precision": F.col("kept"), "recall": F.col("all_same")}
    return counts.select("all_same", F.inline("rows")).select(
        "threshold_percent", "kept", "same_person",
        *[F.when(whole > 0, F.col("same_person") / whole).alias(name) for name, whole in ratio.items()])


def reviewed_accounts(owners: DataFrame, deaths: DataFrame, link_checks: DataFrame, as_of: date) -> DataFrame:
    """The matched accounts without links that clerks found to be namesakes; ``confirmed`` where one is the same person.

    Unchecked, undecided and disputed links count as before.
    """
    links = link_owners_to_deaths(
        sole_owners(owners, as_of), deaths, death_carry=(*RECORD, "date_deces"), block_owners=owners)
    same = F.coalesce("same_person", F.lit(True))
    kept = join_links(links, latest_verdicts(link_checks), "left").where(same)
    confirmed = F.coalesce(F.bool_or("same_person"), F.lit(False)).alias("confirmed")
    return flags_false_when_null(deceased_accounts(summarise_links(kept, as_of, more=[confirmed]))).drop("age")


def reviewed_property_layer(
    owners: DataFrame, deaths: DataFrame, link_checks: DataFrame, parcel_accounts: DataFrame, parcels: DataFrame, premises: DataFrame,
    lots: DataFrame, communes: DataFrame, as_of: date,
) -> DataFrame:
    """One row for each parcel and each co-ownership lot of the accounts in ``reviewed_accounts``."""
    accounts = materialize(reviewed_accounts(owners, deaths, link_checks, as_of))
    return account_property(accounts, parcel_accounts, parcels, premises, lots, communes, "reviewed property layer")
