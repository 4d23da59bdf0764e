"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vacantia import DEFAULT_AS_OF, jobs
from vacantia.functions.names import normalise
from vacantia.operators.owners import sole_owners
from vacantia.plans.layers import matched_accounts
from vacantia.plans.register import lag_days, utc_date
from vacantia.sources.readers import read_table


def within_rank(values: list[int], value: int, q: float) -> bool:
    """``value`` occurs at a position within 0.01 n of ceil(q n) in the sorted values."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_distinct_accounts_within_five_percent(spark, medium_dir):
    approx = {r["department"]: r for r in jobs.approx_deceased_accounts_by_department(spark, medium_dir).collect()}
    premises, owners, deaths = (read_table(spark, medium_dir, n) for n in ("premises", "owners", "deaths"))
    dead = matched_accounts(owners, deaths, DEFAULT_AS_OF).select("id_dnupro")
    exact = (premises.where(F.col("id_com").isNotNull()).join(dead, "id_dnupro")
             .groupBy(F.substring("id_com", 1, 2).alias("department"))
             .agg(F.count(F.lit(1)).alias("units"), F.count_distinct("id_dnupro").alias("accounts")).collect())
    assert set(approx) == {r["department"] for r in exact}
    for r in exact:
        assert approx[r["department"]]["units"] == r["units"]
        assert abs(approx[r["department"]]["accounts"] - r["accounts"]) <= 0.05 * r["accounts"]


def test_age_quantiles_rank_margin(spark, medium_dir):
    out = jobs.owner_age_quantiles_by_department(spark, medium_dir).collect()
    ages = (sole_owners(read_table(spark, medium_dir, "owners"), DEFAULT_AS_OF).where(F.col("age").isNotNull())
            .select(F.substring("id_dnupro", 1, 2).alias("d"), "age").toPandas())
    groups = ages.groupby("d")["age"].apply(list).to_dict()
    assert {r["department"] for r in out} == set(groups)
    for r in out:
        values = groups[r["department"]]
        assert r["owners"] == len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert within_rank(values, r[col], q)


def test_lag_quantiles_rank_margin(spark, medium_dir):
    out = jobs.delivery_lag_quantiles(spark, medium_dir).collect()
    lags = (read_table(spark, medium_dir, "deaths")
            .select(F.year(utc_date("received_at")).alias("y"), lag_days().alias("lag"))
            .where(F.col("lag").isNotNull()).toPandas())
    groups = lags.groupby("y")["lag"].apply(list).to_dict()
    for r in out:
        values = groups[r["year"]]
        assert r["rows"] == len(values)
        assert within_rank(values, r["p50_lag"], 0.5) and within_rank(values, r["p95_lag"], 0.95)


def test_heavy_hitters_cover_the_top(spark, medium_dir):
    out = {r["nom"]: r["rows"] for r in jobs.surname_heavy_hitters(spark, medium_dir).collect()}
    counts = (read_table(spark, medium_dir, "deaths").select(normalise("nom").alias("nom"))
              .where(F.col("nom").isNotNull()).groupBy("nom").count().toPandas())
    exact = dict(zip(counts["nom"], counts["count"]))
    n = sum(exact.values())
    assert len(out) == min(50, len(exact))
    fiftieth = sorted(exact.values(), reverse=True)[min(50, len(exact)) - 1]
    for name, c in exact.items():
        if c > fiftieth + 0.001 * n:
            assert name in out
    for name, est in out.items():
        assert exact[name] <= est <= exact[name] + 0.001 * n
