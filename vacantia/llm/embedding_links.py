"""Near-duplicate embeddings by randomly rotated binary codes.

A vector is rotated at random and only the signs are kept, with one stored
correction factor. The signs give an unbiased estimate of any inner product
and bounds around it; only pairs whose upper bound reaches the threshold
are compared exactly.

Estimating all pairs would grow with the square of the table, so the code is
also cut into bands, and pairs are formed among vectors of one label that
agree on a whole band. The number of bands follows from the wanted recall.
Equal vectors are one node from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.components import connected_components
from vacantia.llm.tables import read, written

#: Chance of forming a pair that is just at the threshold; closer pairs have a higher one.
RECALL = 0.9999
#: Vectors of a band's bucket that one task compares with each other, at most (about).
BUCKET = 1024
#: Width of the bounds in standard deviations of the estimate.
DEVIATIONS = 4.0


_rotations: dict[tuple[int, int], np.ndarray] = {}


def rotations(dimensions: int, bits: int) -> np.ndarray:
    """Random rotations side by side, enough for ``bits`` signs."""
    if (dimensions, bits) not in _rotations:
        rng = np.random.default_rng(9)
        _rotations[dimensions, bits] = np.concatenate([
            np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-bits // dimensions))], axis=1)
    return _rotations[dimensions, bits]


def bands_for(rows: int, threshold: float) -> tuple[int, int]:
    """Bits of a band, so that chance agreements stay rare among ``rows`` vectors, and how many bands give the recall."""
    bits = min(30, max(8, math.ceil(math.log2(max(rows, 1))) + 2))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - agree))


def _coded(bits: int, bands: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {k: [] for k in ("node", "label", "copies", "vector", "keys")}
            for row in batch.to_pylist():
                x = np.array(row["embedding"], np.float64)
                signs = (x @ rotations(len(x), bits * bands))[:bits * bands] > 0
                keys = signs.reshape(bands, bits) @ (1 << np.arange(bits))
                for name, value in (("node", row["node"]), ("label", row["label"]), ("copies", row["copies"]),
                                    ("vector", x.tobytes()), ("keys", keys.astype(np.int64))):
                    rows[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["node"], pa.string()), pa.array(rows["label"], pa.string()), pa.array(rows["copies"], pa.int64()),
                 pa.array(rows["vector"], pa.binary()), pa.array(rows["keys"], pa.list_(pa.int64()))], list(rows))

    return code


def estimate(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of all pairs of unit rows from the signs of the first, and how far they may be off."""
    dimensions = x.shape[1]
    turned = x @ rotations(dimensions, dimensions)
    signs = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dimensions)
    factor = np.maximum((signs * turned).sum(axis=1), 1e-9)
    spread = np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(dimensions - 1, 1))
    return (signs @ turned.T) / factor[:, None], DEVIATIONS * spread


def _linked(rows: list[dict], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a bucket that reach the threshold and that no earlier band has brought together."""
    band = rows[0]["band"]
    x = np.stack([np.frombuffer(r["vector"]) for r in rows])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    guess, off = estimate(x)
    i, j = np.nonzero(np.triu(guess + off[:, None] >= threshold, 1))
    side = np.array([r["side"] for r in rows])
    if rows[0]["cell"] != rows[0]["other"]:
        i, j = (a[side[i] != side[j]] for a in (i, j))
    near = np.concatenate([np.einsum("ij,ij->i", x[i[k:k + 65536]], x[j[k:k + 65536]]) >= threshold
                           for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    i, j = i[near], j[near]
    keys = np.array([r["keys"] for r in rows])
    new = np.ones(len(i), bool)
    for earlier in range(band):
        new &= keys[i, earlier] != keys[j, earlier]
    return i[new], j[new]


def _compare(threshold: float):
    """Links within each bucket; rows come sorted by bucket."""
    def bucket_links(rows: list[dict], out: tuple[list, ...]) -> None:
        if len(rows) < 2:
            return
        i, j = _linked(rows, threshold)
        copies = np.array([r["copies"] for r in rows])
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        root, before = np.arange(len(rows)), None
        while before is None or (before != root).any():
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
        for k in np.flatnonzero(links):
            for column, value in zip(out, (rows[k]["node"], int(links[k]), rows[root[k]]["node"]), strict=True):
                column.append(value)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, key = [], None

        def flushed(out):
            return pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())],
                                              ["node", "links", "root"])

        for batch in batches:
            out = ([], [], [])
            for row in batch.to_pylist():
                own = tuple(row[c] for c in ("label", "band", "key", "cell", "other"))
                if own != key:
                    bucket_links(rows, out)
                    rows, key = [], own
                rows.append(row)
            yield flushed(out)
        out = ([], [], [])
        bucket_links(rows, out)
        yield flushed(out)

    return compare


def link_embeddings(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    ``vectors`` needs vec_id, embedding and label; further columns are
    ignored. Two rows link when their labels are equal and the cosine of
    their embeddings, in double precision, is at least ``threshold``.
    n_links counts the other rows that a row links with, component_id is the
    smallest vec_id reachable, and the rows that bear it are kept. Rows with
    a null label or a null, empty, zero or non-finite vector link with
    nothing. Repeated rows link like other equal vectors.
    """
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0),
        F.lit(False))
    node = F.concat(F.hex(F.xxhash64("label", "embedding")), F.hex(F.xxhash64("embedding", F.lit(1), "label")))
    rows = vectors.select("vec_id", "label", "embedding", F.when(sound, node).alias("node"))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("label").cast("string").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, bands = bands_for(most, threshold)
    coded = written(distinct.mapInArrow(
        _coded(bits, bands), "node string, label string, copies long, vector binary, keys array<long>"), "codes")

    banded = coded.select("node", "label", F.octet_length("vector").alias("size"), F.posexplode("keys").alias("band", "key"))
    held = banded.groupBy("label", "size", "band", "key").count().where("count > 1").select(
        "label", "size", "band", "key", F.ceil(F.col("count") / BUCKET).cast("int").alias("chunks"))
    # A large bucket is cut into chunks, and each pair of chunks meets in a cell of its own.
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    dealt = banded.join(held, ["label", "size", "band", "key"]).withColumn("side", chunk).select(
        "node", "size", "band", "key", "side", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("with")).select(
        "node", "size", "band", "key", "side", F.least("side", "with").alias("cell"), F.greatest("side", "with").alias("other"))
    cells = dealt.join(coded, "node").repartition("label", "size", "band", "key", "cell", "other").sortWithinPartitions(
        "label", "size", "band", "key", "cell", "other")
    found = written(cells.select("node", "label", "copies", "vector", "keys", "band", "key", "side", "cell", "other").mapInArrow(
        _compare(threshold), "node string, links long, root string"), "links")

    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    of_node = rows.where("node is not null").groupBy("node").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    classes = of_node.join(counted, "node", "left").join(roots, "node", "left").select(
        "node", "least", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    placed = rows.join(classes.join(smallest, "root").select("node", "n_links", "component_id"), "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings: equal label and a cosine of 0.98 or more."""
    return link_embeddings(read(spark, tables_dir, "embeddings"))
