"""Match confidence for owner-to-death links (Fellegi-Sunter, fitted by EM).

Every link already shares a birth date and contained names, but namesakes
and loose containment (``JEAN`` in ``JEANNE``) produce false leads. Each link
gets a comparison vector of independent pieces of evidence, each agreeing
(1), disagreeing (0) or missing (NULL):

* ``same_surname``    normalised surnames are equal, not just contained;
* ``same_given``      normalised given-name texts are equal;
* ``same_first_given`` first given names are equal;
* ``same_birthplace`` the owner's birthplace code equals the register's;
* ``same_sex``        the owner's title (M / MME, MLE) fits the register's sex;
* ``sole_claim``      the death record links to no other sole account.

The model has a match prior and, per feature, the chance of agreement among
true matches (m) and among non-matches (u). Expectation-maximisation fits
them without labelled pairs: each iteration is one aggregation over the
links, and only the dozen parameters travel to the driver. A link's
``match_weight`` is the log2 likelihood ratio and ``match_probability`` the
posterior chance that owner and record are the same person.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.names import normalise
from vacantia.operators.linkage import DEATH_RECORD, link_owners_to_deaths
from vacantia.operators.owners import sole_owners
from vacantia.session import materialize

FEATURES = ("same_surname", "same_given", "same_first_given", "same_birthplace", "same_sex", "sole_claim")
# Titles of persons in the land-tax file and the register's sex codes.
TITLE_SEX = {"M": "1", "MME": "2", "MLE": "2"}
EPS = 1e-4


def _first_token(c: Column) -> Column:
    return F.split(c, " ").getItem(0)


def _agree(a: Column, b: Column) -> Column:
    """1 when equal, 0 when different, NULL when either side is missing."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).when(a == b, 1).otherwise(0).cast("int")


def link_features(owners: DataFrame, deaths: DataFrame, as_of: date, carry: Sequence[str] = ()) -> DataFrame:
    """Links between sole owners and register rows, with their comparison vector and further register columns in ``carry``."""
    sole = sole_owners(owners, as_of, columns=("dnomlp", "dprnlp", "jdatnss", "dqualp", "dldnss"))
    links = link_owners_to_deaths(
        sole, deaths,
        owner_carry=("id_dnupro", "age", "dnomlp", "dprnlp", "dqualp", "dldnss"),
        death_carry=(*DEATH_RECORD, "sexe", "lieu_naissance", *carry),
        block_owners=owners,
    )
    record = F.struct(*[F.col(c) for c in DEATH_RECORD])
    claims = links.groupBy(record.alias("_rec")).agg(F.count_distinct("id_dnupro").alias("_claims"))
    title_sex = F.create_map(*[x for k, v in TITLE_SEX.items() for x in (F.lit(k), F.lit(v))])
    owner_place = F.split(F.trim(F.col("dldnss")), " ").getItem(0)
    with_claims = links.withColumn("_rec", record).join(claims, "_rec")
    return with_claims.select(
        "id_dnupro", "age", *DEATH_RECORD, *carry,
        _agree(normalise("nom"), normalise("dnomlp")).alias("same_surname"),
        _agree(normalise("prenom"), normalise("dprnlp")).alias("same_given"),
        _agree(_first_token(normalise("prenom")), _first_token(normalise("dprnlp"))).alias("same_first_given"),
        _agree(F.col("lieu_naissance"), F.when(owner_place != "", owner_place)).alias("same_birthplace"),
        _agree(F.col("sexe"), F.element_at(title_sex, F.col("dqualp"))).alias("same_sex"),
        (F.col("_claims") == 1).cast("int").alias("sole_claim"),
    )


def _likelihood(params: dict, kind: str) -> Column:
    out = F.lit(1.0)
    for f in FEATURES:
        p = params[f"{kind}_{f}"]
        term = F.when(F.col(f) == 1, F.lit(p)).when(F.col(f) == 0, F.lit(1.0 - p)).otherwise(F.lit(1.0))
        out = out * term
    return out


def _posterior(params: dict) -> Column:
    m = F.lit(params["prior"]) * _likelihood(params, "m")
    u = F.lit(1.0 - params["prior"]) * _likelihood(params, "u")
    return m / (m + u)


def _clamp(x: float | None, default: float) -> float:
    if x is None:
        return default
    return min(max(float(x), EPS), 1.0 - EPS)


def fit_em(features: DataFrame, tolerance: float = 1e-4) -> dict:
    """Fit the prior and the per-feature m and u chances by EM, until none moves by ``tolerance`` or more."""
    params = {"prior": 0.8, **{f"m_{f}": 0.9 for f in FEATURES}, **{f"u_{f}": 0.3 for f in FEATURES}}
    while True:
        w = _posterior(params)
        aggs = [F.avg(w).alias("prior")]
        for f in FEATURES:
            seen = F.col(f).isNotNull()
            aggs += [
                (F.sum(F.when(seen, w * F.col(f))) / F.sum(F.when(seen, w))).alias(f"m_{f}"),
                (F.sum(F.when(seen, (1 - w) * F.col(f))) / F.sum(F.when(seen, 1 - w))).alias(f"u_{f}"),
            ]
        row = features.agg(*aggs).first().asDict()
        new = {k: _clamp(row.get(k), params[k]) for k in params}
        delta = max(abs(new[k] - params[k]) for k in params)
        params = new
        if delta < tolerance:
            return params


def apply_model(features: DataFrame, params: dict) -> DataFrame:
    """Add the match weight and probability of fitted ``params`` to each link."""
    weight = F.log2(_likelihood(params, "m") / _likelihood(params, "u"))
    return features.select("*", weight.alias("match_weight"), _posterior(params).alias("match_probability"))


def match_confidence(owners: DataFrame, deaths: DataFrame, as_of: date) -> DataFrame:
    """Every link with its evidence, match weight and match probability."""
    features = materialize(link_features(owners, deaths, as_of))
    return apply_model(features, fit_em(features))
