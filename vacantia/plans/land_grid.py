"""How much land deceased owners hold in each square of a grid, for maps of areas too large to show single parcels."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.geometry import is_accepted
from vacantia.functions.shapes import areas_by_square, square

#: Squares with less land than this, in square metres, are left out.
LEAST_LAND = 1.0


def _divided(size: float):
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(parcel, x, y, area) for parcel, wkb in zip(batch.column("id_par").to_pylist(), batch.column("geom").to_pylist(), strict=True)
                    for (x, y), area in areas_by_square(wkb, size).items()]
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["id_par", "cell_x", "cell_y", "area"])

    return divide


def deceased_land_grid(parcels: DataFrame, parcel_layer: DataFrame, size: float) -> DataFrame:
    """Per square of ``size`` metres: area of all parcels, area of those in ``parcel_layer``, their share and the square's outline.

    A parcel counts in every square that it reaches into, with its area
    there. Parcels without an outline, or with one that map layers can't
    take, are left out. Outlines are divided where they are read, so only
    their areas by square are shuffled.
    """
    held = parcel_layer.select("id_par").distinct().withColumn("_held", F.lit(True))
    land = parcels.where(F.col("geom").isNotNull() & is_accepted("geom")).select("id_par", "geom").mapInArrow(
        _divided(size), "id_par string, cell_x long, cell_y long, area double")

    @F.pandas_udf("binary")
    def outline(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([square(*cell, size) for cell in zip(x, y, strict=True)])

    squares = land.join(held, "id_par", "left").groupBy("cell_x", "cell_y").agg(
        F.sum("area").alias("land_area"), F.sum(F.when(F.col("_held"), F.col("area")).otherwise(0.0)).alias("deceased_area"))
    return squares.where(F.col("land_area") >= LEAST_LAND).select(
        "*", (F.col("deceased_area") / F.col("land_area")).alias("deceased_share"), outline("cell_x", "cell_y").alias("geom"))
