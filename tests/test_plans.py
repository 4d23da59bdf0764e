"""Physical plans of the main reports: no cross products or Python, pruned scans."""

from __future__ import annotations

import pytest

from vacantia import jobs
from vacantia.plans import refresh


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.deceased_owner_lots, jobs.deceased_owner_parcels, jobs.death_links,
                                 jobs.deceased_owner_premises])
def test_no_cartesian_or_python(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.deceased_owner_parcels(spark, small_dir))
    assert "ReadSchema: struct<id_par:string,id_dnupro:string,dcntpa:bigint,gparbat:string>" in text \
        or "dnvoiri" not in text
    assert "ddenom" not in text and "dldnss" not in text


def test_filters_reach_the_parquet_scans(spark, small_dir):
    lots = plan_text(jobs.deceased_owner_lots(spark, small_dir))
    assert "PushedFilters: [In(dteloc, [1,2]" in lots
    assert "Not(EqualNullSafe(date_naissance,0--))" in lots
    received = plan_text(jobs.death_summary_as_received(spark, small_dir))
    assert "LessThan(received_at,2025-01-01" in received


@pytest.mark.parametrize("job", [jobs.flag_transitions, jobs.lot_layer_refresh, jobs.parcel_layer_refresh])
def test_two_dates_need_one_linkage(spark, small_dir, monkeypatch, job):
    """The names of owners and register rows are compared in one join at most, also in what is checkpointed."""
    plans, real = [], refresh.materialize
    monkeypatch.setattr(refresh, "materialize", lambda df: plans.append(plan_text(df)) or real(df))
    plans.append(plan_text(job(spark, small_dir)))
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line and "_d_sn" in line]
    assert len(joins) == 1
