"""GeoJSON features of the parcel layer: known points, ring directions, and every point found again in the projection."""

from __future__ import annotations

import json
import math
import struct

import numpy as np
import pytest

from vacantia import jobs
from vacantia.functions import web_map
from vacantia.functions.shapes import read_polygons


def to_metres(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """The forward projection, by isometric latitude."""
    e = math.sqrt(2 / 298.257222101 - 1 / 298.257222101**2)

    def isometric(x):
        return np.arctanh(np.sin(x)) - e * np.arctanh(e * np.sin(x))

    def normal(x):
        return 6378137.0 / np.sqrt(1 - (e * np.sin(x)) ** 2)

    low, high, origin = map(np.radians, (44.0, 49.0, 46.5))
    n = np.log(normal(high) * np.cos(high) / (normal(low) * np.cos(low))) / (isometric(low) - isometric(high))
    c = normal(low) * np.cos(low) / n * np.exp(n * isometric(low))
    r, turn = c * np.exp(-n * isometric(np.radians(lat))), n * np.radians(lon - 3)
    return np.stack([700000 + r * np.sin(turn), 6600000 + c * np.exp(-n * isometric(origin)) - r * np.cos(turn)], axis=1)


def polygon(*rings, order="<") -> bytes:
    body = b"".join(struct.pack(f"{order}I{2 * len(r)}d", len(r), *(x for p in r for x in p)) for r in rings)
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + body


def test_projection_origin():
    assert web_map.to_degrees(np.array([[700000.0, 6600000.0]]))[0] == pytest.approx([3, 46.5], abs=1e-11)


def test_rings_turn_and_stay_closed():
    """A made-up square with a hole, drawn in both directions and byte orders."""
    square = [(650000, 6860000), (650100, 6860000), (650100, 6860100), (650000, 6860100), (650000, 6860000)]
    hole = [(650020, 6860020), (650040, 6860020), (650040, 6860040), (650020, 6860020)]
    texts = set()
    for order in "<>":
        text, *box = web_map.multipolygon(polygon(square, hole, order=order))
        other, *same = web_map.multipolygon(polygon(square[::-1], hole[::-1], order=order))
        (rings,) = json.loads(text)["coordinates"]
        assert [web_map.turns_left(np.array(r)) for r in rings] == [True, False]
        assert all(r[0] == r[-1] for r in rings) and box == same and json.loads(other)["coordinates"] == [rings]
        texts.add(text)
    assert len(texts) == 1


def test_features_hold_the_layer(spark, medium_dir, scratch):
    layer = {r.id_par: r.asDict() for r in jobs.deceased_owner_parcels(spark, medium_dir).where("geom is not null").collect()}
    rows = jobs.web_map_features(spark, medium_dir, output_path=f"{scratch}/features").collect()
    assert {r.id_par for r in rows} == set(layer) and len(rows) == len(layer) > 0
    assert sorted(r.value for r in spark.read.text(f"{scratch}/features").collect()) == sorted(r.feature for r in rows)
    for row in rows:
        feature, wanted = json.loads(row.feature), layer[row.id_par]
        geom = wanted.pop("geom")
        assert (feature["type"], feature["id"], feature["properties"]) == ("Feature", row.id_par, wanted)
        stored = [ring for rings in read_polygons(bytes(geom)) for ring in rings]
        drawn = [np.array(ring) for rings in feature["geometry"]["coordinates"] for ring in rings]
        assert len(stored) == len(drawn)
        for a, b in zip(stored, drawn, strict=True):
            back = to_metres(*b.T)
            assert min(np.abs(back - a).max(), np.abs(back[::-1] - a).max()) < 1e-4
        points = np.concatenate(drawn)
        assert [row.lon_min, row.lat_min, row.lon_max, row.lat_max] == [*points.min(axis=0), *points.max(axis=0)]
