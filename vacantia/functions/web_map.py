"""Parcel outlines as GeoJSON in longitude and latitude, the form that web maps load."""

from __future__ import annotations

import json
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.shapes import read_polygons

# Executors need no copy of this module: its functions travel with the tasks that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lambert-93 (EPSG:2154): the GRS 80 ellipsoid's axis and flattening, the projection's origin and two parallels in
#: degrees, and the origin's coordinates in metres.
AXIS, FLATTENING = 6378137.0, 1 / 298.257222101
ORIGIN_LON, ORIGIN_LAT, PARALLELS = 3.0, 46.5, (44.0, 49.0)
FALSE_EAST, FALSE_NORTH = 700000.0, 6600000.0
#: Decimals of a degree; the last one is a hundredth of a millimetre.
DECIMALS = 10

_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))


def _stretch(lat: float) -> float:
    """tan of half the colatitude on the sphere that keeps the ellipsoid's angles."""
    e = _ECCENTRICITY * math.sin(lat)
    return math.tan(math.pi / 4 - lat / 2) / ((1 - e) / (1 + e)) ** (_ECCENTRICITY / 2)


def _cone() -> tuple[float, float, float]:
    """The cone's constant, its scale in metres, and the distance of the origin from its tip."""
    first, second = map(math.radians, PARALLELS)
    widths = [math.cos(lat) / math.sqrt(1 - (_ECCENTRICITY * math.sin(lat)) ** 2) for lat in (first, second)]
    n = math.log(widths[0] / widths[1]) / math.log(_stretch(first) / _stretch(second))
    scale = AXIS * widths[0] / (n * _stretch(first) ** n)
    return n, scale, scale * _stretch(math.radians(ORIGIN_LAT)) ** n


def to_degrees(points: np.ndarray) -> np.ndarray:
    """Longitude and latitude of Lambert-93 points."""
    n, scale, tip = _cone()
    east, north = points[:, 0] - FALSE_EAST, tip - (points[:, 1] - FALSE_NORTH)
    stretch = (np.hypot(east, north) / scale) ** (1 / n)
    lat = math.pi / 2 - 2 * np.arctan(stretch)
    # Each turn leaves less than a hundredth of the error.
    for _ in range(8):
        e = _ECCENTRICITY * np.sin(lat)
        lat = math.pi / 2 - 2 * np.arctan(stretch * ((1 - e) / (1 + e)) ** (_ECCENTRICITY / 2))
    return np.degrees(np.stack([np.arctan2(east, north) / n + math.radians(ORIGIN_LON), lat], axis=1))


def turns_left(ring: np.ndarray) -> bool:
    """Whether a ring's net area is counterclockwise."""
    x, y = (ring - ring[:1]).T
    return float((x * np.roll(y, -1) - np.roll(x, -1) * y).sum()) > 0


def multipolygon(wkb: bytes) -> tuple[str, float | None, float | None, float | None, float | None]:
    """A GeoJSON MultiPolygon and the least and greatest longitude and latitude; outlines counterclockwise, holes clockwise."""
    parts, corners = [], []
    for rings in read_polygons(wkb):
        turned = []
        for i, ring in enumerate(rings):
            if len(ring) and turns_left(ring) == (i > 0):
                ring = ring[::-1]
            turned.append(np.round(to_degrees(ring), DECIMALS))
        parts.append([ring.tolist() for ring in turned])
        corners += [ring for ring in turned if len(ring)]
    text = json.dumps({"type": "MultiPolygon", "coordinates": parts}, separators=(",", ":"))
    if not corners:
        return text, None, None, None, None
    points = np.concatenate(corners)
    return text, *points.min(axis=0).tolist(), *points.max(axis=0).tolist()


def geojson(geom: Column | str) -> Column:
    """Struct of (geometry, lon_min, lat_min, lon_max, lat_max) for 2D Polygon or MultiPolygon WKB that isn't null."""
    columns = ["geometry", "lon_min", "lat_min", "lon_max", "lat_max"]

    def convert(outlines: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([multipolygon(bytes(wkb)) for wkb in outlines], columns=columns)

    return F.pandas_udf(convert, "geometry string, lon_min double, lat_min double, lon_max double, lat_max double")(geom)


def feature(identifier: Column, properties: Column, geometry: Column) -> Column:
    """A GeoJSON Feature as text, from its id, a struct of properties (nulls are written) and its geometry as text."""
    head = F.to_json(F.struct(F.lit("Feature").alias("type"), identifier.alias("id"), properties.alias("properties")),
                     {"ignoreNullFields": "false"})
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"geometry":'), geometry, F.lit("}"))
