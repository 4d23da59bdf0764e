"""Land by grid square: made-up outlines against sampled areas, and whole tables against each parcel's own area."""

from __future__ import annotations

import struct

import numpy as np
import pytest

from vacantia import jobs
from vacantia.functions.shapes import areas_by_square, read_polygons
from vacantia.sources.sinks import read_layer


def polygon(*rings, order="<") -> bytes:
    body = b"".join(struct.pack(f"{order}I{2 * len(r)}d", len(r), *np.asarray(r, float).ravel()) for r in rings)
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + body


def shoelace(ring) -> float:
    x, y = np.asarray(ring, float).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def sampled(ring, x: int, y: int, size: float, steps: int = 20_000) -> float:
    """Net area of a ring in one square, from the heights of its edges at many places."""
    at, total = (x + (np.arange(steps) + 0.5) / steps) * size, np.zeros(steps)
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if x1 != x2:
            under = (at >= min(x1, x2)) & (at < max(x1, x2))
            height = np.clip(y1 + (at - x1) * (y2 - y1) / (x2 - x1), y * size, (y + 1) * size) - y * size
            total += np.where(under, height, 0) * (1 if x2 < x1 else -1)
    return float(total.sum() * size / steps)


def test_hole_across_four_squares():
    outer = [(8, 8), (12, 8), (12, 12), (8, 12), (8, 8)]
    hole = [(9, 9), (9, 11), (11, 11), (11, 9), (9, 9)]
    for rings in ((outer, hole), (outer[::-1], hole), (outer, hole[::-1])):
        for order in "<>":
            assert areas_by_square(polygon(*rings, order=order), 10) == {(0, 0): 3, (0, 1): 3, (1, 0): 3, (1, 1): 3}


def test_any_outline():
    """Random outlines cross themselves many times."""
    draw = np.random.default_rng(5)
    for corners in (3, 4, 7, 12) * 5:
        ring = [tuple(p) for p in draw.uniform(-15, 25, (corners, 2))]
        ring.append(ring[0])
        parts, sign = areas_by_square(polygon(ring), 10), np.sign(shoelace(ring))
        assert sum(parts.values()) == pytest.approx(abs(shoelace(ring)), abs=1e-9)
        for (x, y), area in parts.items():
            assert area == pytest.approx(sign * sampled(ring, x, y, 10), abs=0.05)


def test_whole_table(spark, medium_dir, scratch):
    rows = jobs.deceased_land_grid(spark, medium_dir, output_path=f"{scratch}/grid").collect()
    assert read_layer(spark, f"{scratch}/grid").schema["geom"].metadata["srid"] == 2154

    def area(parcels) -> float:
        return sum(abs(shoelace(ring)) * (-1 if i else 1) for r in parcels.select("geom").where("geom is not null").collect()
                   for rings in read_polygons(bytes(r.geom)) for i, ring in enumerate(rings))

    good = jobs.multipolygon_parcels(spark, medium_dir)
    assert sum(r.land_area for r in rows) == pytest.approx(area(good), abs=len(rows))
    assert sum(r.deceased_area for r in rows) == pytest.approx(area(jobs.deceased_owner_parcels(spark, medium_dir)), abs=len(rows))
    for r in rows:
        ((outline,),) = read_polygons(bytes(r.geom))
        assert 0 <= r.deceased_share <= 1 and shoelace(outline) == 1e6 and outline[0].tolist() == [r.cell_x * 1000, r.cell_y * 1000]
