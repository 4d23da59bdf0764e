"""WKB geometry handling as binary column expressions.

Parcel outlines arrive as plain 2D WKB in Lambert-93 (SRID 2154). The map
layers need MultiPolygons, so a Polygon is wrapped into a one-part
MultiPolygon by prefixing a little-endian MultiPolygon header and a part
count of one; the polygon's own bytes follow unchanged, whatever their byte
order. Everything stays a byte-level column expression, so it runs inside
whole-stage code generation with no geometry library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SRID = 2154

# First five WKB bytes (byte order, then geometry type) of each accepted kind.
POLYGON_LE = bytes.fromhex("0103000000")
POLYGON_BE = bytes.fromhex("0000000003")
MULTIPOLYGON_LE = bytes.fromhex("0106000000")
MULTIPOLYGON_BE = bytes.fromhex("0000000006")
# Little-endian MultiPolygon header followed by a part count of one.
ONE_PART_MULTIPOLYGON = bytes.fromhex("010600000001000000")

KIND_NULL = "null"
KIND_POLYGON_LE = "polygon_le"
KIND_POLYGON_BE = "polygon_be"
KIND_MULTIPOLYGON_LE = "multipolygon_le"
KIND_MULTIPOLYGON_BE = "multipolygon_be"
KIND_OTHER = "other"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wkb_header(c) -> Column:
    """First five bytes of a WKB value (fewer when shorter)."""
    return F.substring(_col(c), 1, 5)


def wkb_kind(c) -> Column:
    """Classify a WKB value by byte order and type; EWKB, Z, M and junk are 'other'."""
    g = _col(c)
    h = wkb_header(g)
    return (
        F.when(g.isNull(), F.lit(KIND_NULL))
        .when(h == F.lit(POLYGON_LE), F.lit(KIND_POLYGON_LE))
        .when(h == F.lit(POLYGON_BE), F.lit(KIND_POLYGON_BE))
        .when(h == F.lit(MULTIPOLYGON_LE), F.lit(KIND_MULTIPOLYGON_LE))
        .when(h == F.lit(MULTIPOLYGON_BE), F.lit(KIND_MULTIPOLYGON_BE))
        .otherwise(F.lit(KIND_OTHER))
    )


def is_polygon(c) -> Column:
    h = wkb_header(c)
    return (h == F.lit(POLYGON_LE)) | (h == F.lit(POLYGON_BE))


def is_multipolygon(c) -> Column:
    h = wkb_header(c)
    return (h == F.lit(MULTIPOLYGON_LE)) | (h == F.lit(MULTIPOLYGON_BE))


def is_accepted(c) -> Column:
    """NULL, or a 2D Polygon or MultiPolygon in either byte order."""
    g = _col(c)
    return g.isNull() | is_polygon(g) | is_multipolygon(g)


def to_multipolygon(c) -> Column:
    """Wrap a Polygon as a one-part MultiPolygon; other values pass unchanged."""
    g = _col(c)
    return F.when(is_polygon(g), F.concat(F.lit(ONE_PART_MULTIPOLYGON), g)).otherwise(g)


def require_multipolygon(c, context: str = "geometry") -> Column:
    """Promote to MultiPolygon and fail the query on any other geometry kind."""
    g = _col(c)
    message = F.concat(
        F.lit(f"{context}: not a 2D Polygon or MultiPolygon WKB, header "),
        F.coalesce(F.hex(wkb_header(g)), F.lit("")),
    )
    return F.when(is_accepted(g), to_multipolygon(g)).otherwise(F.raise_error(message).cast("binary"))


def tag_srid(df: DataFrame, column: str = "geom", srid: int = SRID) -> DataFrame:
    """Record the encoding, geometry type and SRID in the column metadata."""
    return df.withMetadata(
        column, {"encoding": "WKB", "geometry_type": "MultiPolygon", "srid": srid, "crs": f"EPSG:{srid}"}
    )
