"""Parcel clusters against a comparison of all pairs by dense sampling of exact cases, in both byte orders."""

from __future__ import annotations

import random
import struct

import numpy as np
import pytest

from vacantia import jobs
from vacantia.functions.shapes import Shape, within
from vacantia.plans import parcel_clusters as pc


def wkb(*polygons: list[list[tuple[float, float]]], order: str = "<", multi: bool = False) -> bytes:
    def head(kind: int, n: int) -> bytes:
        return struct.pack(order + "BII", order == "<", kind, n)

    parts = [head(3, len(rings)) + b"".join(
        struct.pack(order + "I", len(r) + 1) + b"".join(struct.pack(order + "dd", *p) for p in [*r, r[0]]) for r in rings)
        for rings in polygons]
    return head(6, len(parts)) + b"".join(parts) if multi or len(parts) > 1 else parts[0]


def box(x: float, y: float, w: float, h: float) -> list[tuple[float, float]]:
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h)]


def box_gap(a: tuple, b: tuple) -> float:
    return float(np.hypot(*[max(0.0, b[i] - a[i] - a[i + 2], a[i] - b[i] - b[i + 2]) for i in (0, 1)]))


@pytest.mark.parametrize(("a", "b", "gap"), [
    ([box(0, 0, 10, 10)], [box(10, 0, 5, 5)], 0.0),  # touching
    ([box(0, 0, 10, 10)], [box(13, 14, 5, 5)], 5.0),  # corner to corner
    ([box(0, 0, 100, 100)], [box(40, 40, 5, 5)], 0.0),  # one within the other
    ([box(0, 0, 100, 100), box(20, 20, 60, 60)], [box(40, 40, 5, 5)], 20.0),  # in a hole
    ([box(0, 0, 100, 100), box(20, 20, 60, 60)], [box(10, 40, 30, 5)], 0.0),  # from the area into its hole
    ([box(0, 40, 100, 5)], [box(40, 0, 5, 100)], 0.0),  # crossing, with no corner inside the other
    ([[(0, 0), (10, 0), (0, 10)]], [[(10, 10), (20, 10), (10, 20)]], 50 ** 0.5),  # corner to slanted edge
])
def test_distance(a, b, gap):
    for order in "<>":
        for multi in (False, True):
            one, other = Shape(wkb(a, order=order, multi=multi)), Shape(wkb(b))
            for x, y in ((one, other), (other, one)):
                assert within(x, y, gap + 1e-6)
                assert gap == 0 or not within(x, y, gap - 1e-6)


@pytest.mark.parametrize("crowd", [500, 3])
def test_clusters_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(pc, "CELL_PARCELS", crowd)
    rnd = random.Random(6)
    boxes = [(rnd.uniform(650_000, 654_000), rnd.uniform(6_860_000, 6_864_000), rnd.uniform(5, 90), rnd.uniform(5, 90)) for _ in range(260)]
    boxes += [(650_400.0 * 1, 6_870_000.0, 10.0, 10.0), (650_460.0, 6_870_000.0, 10.0, 10.0), (655_000.0, 6_880_000.0, 3_000.0, 20.0)]
    ids = [f"P{i:04}" for i in range(len(boxes))]
    rnd.shuffle(ids)
    root = dict(zip(ids, ids, strict=True))
    for _ in range(len(ids)):
        before = dict(root)
        for i, a in zip(ids, boxes, strict=True):
            for j, b in zip(ids, boxes, strict=True):
                if box_gap(a, b) <= 50:
                    root[i] = root[j] = min(root[i], root[j])
        if before == root:
            break
    rows = [(i, f"A{k % 7}", None if k % 5 == 0 else k, wkb([box(*b)], order="<>"[k % 2], multi=k % 3 == 0))
            for k, (i, b) in enumerate(zip(ids, boxes, strict=True))]
    parcels = spark.createDataFrame([*rows, ("none", "A1", 1, None)], "id_par string, id_dnupro string, contenance long, geom binary")
    got = {r.id_par: tuple(r)[1:] for r in pc.parcel_clusters(parcels, 50.0).collect()}
    for i, cluster in root.items():
        members = [r for r in rows if root[r[0]] == cluster]
        assert got[i] == (cluster, len(members), sum(r[2] or 0 for r in members), len({r[1] for r in members}))
    assert len(got) == len(rows) and 1 < len(set(root.values())) < len(rows)
    assert pc.parcel_clusters(parcels.where("false"), 50.0).count() == 0


def test_pairs_lead_to_the_first_parcel():
    """A row of parcels, each next to the last: no chain is left to follow."""
    shapes = [Shape(wkb([box(60.0 * i, 0, 20, 20)])) for i in range(40)]
    ids = [f"P{i:02}" for i in range(40)]
    assert sorted(pc.neighbours(ids, shapes, 50.0)) == [("P00", i) for i in ids[1:]]
    assert pc.neighbours(ids, shapes, 30.0) == []


def test_every_located_parcel_is_placed(spark, medium_dir):
    layer = jobs.deceased_owner_parcels(spark, medium_dir).where("geom is not null")
    clusters = jobs.deceased_parcel_clusters(spark, medium_dir).collect()
    assert sorted(r.id_par for r in clusters) == sorted(r.id_par for r in layer.select("id_par").collect())
    assert max(r.cluster_size for r in clusters) > 1 and all(r.cluster_id <= r.id_par for r in clusters)
