"""Groups of neighbouring parcels: a spatial join within a distance, then connected components.

Parcels are laid on a square grid. Two areas at most ``max_gap`` apart have a
point halfway between them that is within half that distance of both, so
they share the square of that point if every parcel goes to all squares
that its box reaches once widened by half the distance. Only parcels of one
square are compared, by exact distance. A crowded square is cut into parts
that meet in pairs, so no task gets more than a bounded number of parcels.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.shapes import Shape, within
from vacantia.operators.joins import meeting_parts
from vacantia.plans.clusters import component_roots
from vacantia.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Least side of a square, in metres; squares grow with the distance.
CELL_SIZE = 400.0
#: Parcels of one part of a square.
CELL_PARCELS = 500
#: Parcels of a task. Outlines are small, but take long to compare, so tasks aren't sized by bytes.
TASK_PARCELS = 2_000


def _laid(max_gap: float, size: float):
    """Each parcel with every square that its widened box reaches."""
    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, geom in enumerate(batch.column("geom").to_pylist()):
                box = Shape(geom).box
                if not np.isnan(box).any():
                    reach = max_gap / 2 + 1e-6
                    x1, y1, x2, y2 = (math.floor(v / size) for v in (box[0] - reach, box[1] - reach, box[2] + reach, box[3] + reach))
                    rows += [(i, x, y) for x in range(x1, x2 + 1) for y in range(y1, y2 + 1)]
            i, x, y = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(i, pa.int64())) for column in batch.columns), pa.array(x, pa.int64()), pa.array(y, pa.int64())],
                [*batch.schema.names, "x", "y"])

    return lay


def neighbours(ids: list[str], shapes: list[Shape], max_gap: float) -> list[tuple[str, str]]:
    """Pairs that connect all neighbours, each parcel to the first of its group; parcels that others connect already aren't compared."""
    boxes, group = np.array([s.box for s in shapes]).reshape(-1, 4), np.arange(len(ids))
    for i in range(len(ids)):
        # Only parcels of other groups can add anything, and in a crowd most soon belong to one.
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        apart = np.maximum(boxes[others, :2] - boxes[i, 2:], boxes[i, :2] - boxes[others, 2:]).clip(0)
        for j in others[(apart ** 2).sum(axis=1) <= (max_gap + 1e-6) ** 2]:
            if group[i] != group[j] and within(shapes[i], shapes[j], max_gap):
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    return [(ids[first], ids[i]) for i, first in enumerate(group) if first != i]


def _compared(max_gap: float):
    """Neighbours of each part of a square; rows come sorted by it."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, shapes, last = [], [], None

        def found() -> pa.RecordBatch:
            a, b = zip(*pairs, strict=True) if (pairs := neighbours(ids, shapes, max_gap)) else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(b, pa.string())], ["a", "b"])

        for batch in batches:
            for id_par, geom, *place in zip(*(batch.column(c).to_pylist() for c in ("id_par", "geom", "x", "y", "low", "high")), strict=True):
                if place != last:
                    yield found()
                    ids, shapes, last = [], [], place
                ids.append(id_par)
                shapes.append(Shape(geom))
        yield found()

    return compare


def parcel_clusters(parcels: DataFrame, max_gap: float) -> DataFrame:
    """Each parcel (id_par, id_dnupro, contenance, geom) with its cluster and the cluster's size, area and accounts.

    Parcels without geometry are left out. The cluster is named after its
    least parcel.
    """
    parcels = materialize(parcels.where("geom is not null").select("id_par", "id_dnupro", "contenance", "geom"))
    tasks = parcels.count() // TASK_PARCELS + 1
    shapes = parcels.select("id_par", "geom").repartition(tasks, "id_par").dropDuplicates(["id_par"])
    laid = shapes.mapInArrow(_laid(max_gap, max(CELL_SIZE, 8 * max_gap)), "id_par string, geom binary, x long, y long")
    place = ("x", "y", "low", "high")
    links = meeting_parts(materialize(laid), ("x", "y"), "id_par", CELL_PARCELS).repartition(tasks, *place).sortWithinPartitions(*place).mapInArrow(
        _compared(max_gap), "a string, b string")
    edges = materialize(links.union(links.select("b", "a")).distinct())
    roots = component_roots(edges).withColumnRenamed("cls", "id_par")
    placed = parcels.drop("geom").join(roots, "id_par", "left").withColumn("cluster_id", F.coalesce("root", "id_par"))
    clusters = placed.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.coalesce(F.sum("contenance"), F.lit(0)).cast("long").alias("cluster_area"),
        F.count_distinct("id_dnupro").alias("accounts"))
    return placed.select("id_par", "cluster_id").join(clusters, "cluster_id").select(
        "id_par", "cluster_id", "cluster_size", "cluster_area", "accounts")
