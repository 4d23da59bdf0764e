"""Plane distance between parcels, for code that runs inside Spark tasks.

The column expressions in ``geometry`` pass outlines on unread. Where parcels
have to be compared, their rings are read from 2D WKB here, in either byte
order and as Polygon or MultiPolygon alike.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
from pyspark import cloudpickle

# Executors need no copy of this module: its functions travel with the tasks that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MULTIPOLYGON = 6


def read_polygons(wkb: bytes) -> list[list[np.ndarray]]:
    """The rings of each polygon as arrays of points, the outline first."""
    polygons, at, waiting = [], 0, 1
    while waiting:
        order = "<" if wkb[at] else ">"
        kind, count = struct.unpack_from(order + "II", wkb, at + 1)
        at, waiting = at + 9, waiting - 1
        if kind == _MULTIPOLYGON:
            waiting += count
            continue
        rings = []
        for _ in range(count):
            (points,) = struct.unpack_from(order + "I", wkb, at)
            rings.append(np.frombuffer(wkb, order + "f8", 2 * points, at + 4).reshape(-1, 2).astype(float))
            at += 4 + 16 * points
        if any(map(len, rings)):
            polygons.append(rings)
    return polygons


class Shape:
    """An area: its edges by polygon, and the box around it."""

    def __init__(self, wkb: bytes):
        self.polygons = [np.concatenate([np.stack([r, np.roll(r, -1, axis=0)], axis=1) for r in rings if len(r)])
                         for rings in read_polygons(wkb)]
        self.edges = np.concatenate(self.polygons) if self.polygons else np.zeros((0, 2, 2))
        points = self.edges[:, 0]
        self.box = np.concatenate([points.min(axis=0), points.max(axis=0)]) if len(points) else np.full(4, np.nan)

    def holds(self, point: np.ndarray) -> bool:
        """Whether a point lies in the area; holes don't belong to it."""
        for edges in self.polygons:
            (x1, y1), (x2, y2) = edges[:, 0].T, edges[:, 1].T
            crossed = (y1 > point[1]) != (y2 > point[1])
            rise = np.where(crossed, y2 - y1, 1.0)
            if np.count_nonzero(crossed & (point[0] < x1 + (point[1] - y1) * (x2 - x1) / rise)) % 2:
                return True
        return False


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def _nearest(points: np.ndarray, edges: np.ndarray) -> float:
    """The least squared distance from any point to any edge."""
    along, apart = edges[:, 1] - edges[:, 0], points[:, None] - edges[None, :, 0]
    length = (along ** 2).sum(axis=1)
    share = np.clip((apart * along).sum(axis=2) / np.where(length > 0, length, 1.0), 0, 1)
    return float(((apart - share[..., None] * along) ** 2).sum(axis=2).min())


def _meet(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether an edge of ``a`` crosses one of ``b``; mere contact shows as a distance of 0."""
    def sides(lines: np.ndarray, others: np.ndarray) -> np.ndarray:
        along = (lines[:, 1] - lines[:, 0])[:, None]
        return np.sign(_cross(along, others[None, :, 0] - lines[:, None, 0])) * np.sign(_cross(along, others[None, :, 1] - lines[:, None, 0]))

    return bool(((sides(a, b) < 0) & (sides(b, a).T < 0)).any())


def within(a: Shape, b: Shape, gap: float) -> bool:
    """Whether the shortest distance between two areas is at most ``gap``; areas that share a point have distance 0."""
    if not len(a.edges) or not len(b.edges):
        return False
    # Small numbers keep more digits.
    first, second = a.edges - a.edges[0, 0], b.edges - a.edges[0, 0]
    if min(_nearest(first[:, 0], second), _nearest(second[:, 0], first)) <= gap ** 2 or _meet(first, second):
        return True
    return any(a.holds(p[0, 0]) for p in b.polygons) or any(b.holds(p[0, 0]) for p in a.polygons)


def _kept_side(ring: np.ndarray, axis: int, limit: float, above: bool) -> np.ndarray:
    """The part of a ring on one side of a line across ``axis``, closed along the line; net areas stay right where it crosses itself."""
    if not len(ring):
        return ring
    after = np.roll(ring, -1, axis=0)
    a, b = ring[:, axis] - limit, after[:, axis] - limit
    inside = a >= 0 if above else a <= 0
    crossed = (a * b) < 0
    share = np.where(crossed, a, 0.0) / np.where(crossed, a - b, 1.0)
    cut = ring + share[:, None] * (after - ring)
    cut[crossed, axis] = limit
    return np.stack([ring, cut], axis=1)[np.stack([inside, crossed], axis=1)]


def _net_area(ring: np.ndarray) -> float:
    """Plane area, positive where the ring turns counterclockwise."""
    if len(ring) < 3:
        return 0.0
    x, y = (ring - ring[0]).T
    return float((x * np.roll(y, -1) - np.roll(x, -1) * y).sum()) / 2


def areas_by_square(wkb: bytes, size: float) -> dict[tuple[int, int], float]:
    """The area in each square of a grid that the shape reaches into; holes, and loops against a ring's net direction, count against it."""
    found: dict[tuple[int, int], float] = {}
    for rings in read_polygons(wkb):
        for i, ring in enumerate(rings):
            whole = _net_area(ring)
            if not whole:
                continue
            sign = (1 if whole > 0 else -1) * (-1 if i else 1)
            left, right = (int(np.floor(f(ring[:, 0]) / size)) for f in (np.min, np.max))
            for x in range(left, right + 1):
                strip = ring if left == right else _kept_side(_kept_side(ring, 0, x * size, True), 0, (x + 1) * size, False)
                if not len(strip):
                    continue
                low, high = (int(np.floor(f(strip[:, 1]) / size)) for f in (np.min, np.max))
                for y in range(low, high + 1):
                    part = strip if low == high else _kept_side(_kept_side(strip, 1, y * size, True), 1, (y + 1) * size, False)
                    found[x, y] = found.get((x, y), 0.0) + sign * _net_area(part)
    return found


def square(x: int, y: int, size: float) -> bytes:
    """A grid square as 2D WKB MultiPolygon."""
    corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
    return struct.pack("<BIIBIII10d", 1, _MULTIPOLYGON, 1, 1, 3, 1, 5, *(size * c for corner in corners for c in corner))
