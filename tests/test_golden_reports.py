"""The two map layers and the death summary on hand-made rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import golden
from vacantia.operators.linkage import death_links, death_summary
from vacantia.operators.owners import sole_owners
from vacantia.plans.layers import deceased_owner_lots, deceased_owner_parcels


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


@pytest.mark.parametrize("method", ["auto", "gram", "birth"])
def test_death_summary(t, method):
    sole = sole_owners(t["owners"], golden.AS_OF)
    rows = death_summary(sole, t["deaths"], golden.AS_OF, method=method).collect()
    got = {r["id_dnupro"]: (r["age"], r["date_deces"], r["deces_recent"], r["deces_ancien"], r["deces_tres_ancien"])
           for r in rows}
    assert got == golden.EXPECTED_SUMMARY


def test_sole_owners_counts_rows_before_other_checks(t):
    sole = {r["id_dnupro"] for r in sole_owners(t["owners"], golden.AS_OF).collect()}
    assert "A04" not in sole  # joint account, even though one row has no birth date
    assert None not in sole
    assert len(sole) == 15


def test_links_keep_repeated_register_rows(spark, t):
    deaths = t["deaths"].unionByName(t["deaths"].where("nom = 'PETIT'"))
    links = death_links(sole_owners(t["owners"], golden.AS_OF), deaths).where("id_dnupro = 'A03'")
    assert links.count() == 4
    summary = death_summary(sole_owners(t["owners"], golden.AS_OF), deaths, golden.AS_OF)
    a03 = summary.where("id_dnupro = 'A03'").first()
    assert (a03["date_deces"], a03["deces_recent"], a03["deces_ancien"]) == ("2025-01-10", True, True)


def test_lot_layer_rows_and_order(t):
    df = deceased_owner_lots(
        t["lots"], t["premises"], t["owners"], t["deaths"], t["parcels"], t["communes"], golden.AS_OF
    )
    got = [tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in df.collect()]
    assert got == golden.EXPECTED_LOTS


def test_parcel_layer_rows(t):
    df = deceased_owner_parcels(t["parcel_accounts"], t["parcels"], t["owners"], t["deaths"], t["communes"],
                                golden.AS_OF)
    got = Counter(tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in df.collect())
    assert got == Counter(golden.EXPECTED_PARCELS)
