"""Readers that apply the declared layouts, and a mapper for other layouts.

Reading with a declared schema avoids schema inference on large folders and
lets Catalyst prune unused columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.sources.schemas import REQUIRED, SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema."""
    path = table_path(tables_dir, name) if fmt == "parquet" else os.path.join(tables_dir, name)
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def read_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def read_jdbc_table(
    spark: SparkSession, url: str, dbtable: str, name: str, mapping: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None, partition_column: str | None = None,
    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table over JDBC and conform it to the layout of ``name``.

    For large tables give a numeric ``partition_column`` with bounds and a
    partition count, so the read is split into parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return conform_source(reader.load(), name, mapping)


def _source_columns(df: DataFrame, name: str, mapping: Mapping[str, str] | None) -> dict[str, Column | None]:
    """Where each declared column's values come from; None for absent optional columns."""
    mapping = dict(mapping or {})
    have = {c.lower(): c for c in df.columns}
    cols = {}
    for field in SCHEMAS[name].fields:
        src = mapping.get(field.name)
        if src is not None:
            expr = F.col(have[src.lower()]) if src.lower() in have else F.expr(src)
        elif field.name.lower() in have:
            expr = F.col(have[field.name.lower()])
        elif field.name in REQUIRED[name]:
            raise ValueError(f"{name}: required column {field.name!r} is missing and not mapped")
        else:
            expr = None
        cols[field.name] = expr
    return cols


def conform_source(df: DataFrame, name: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Adapt a user's layout to the declared layout of table ``name``.

    ``mapping`` maps declared column names to the user's column names (or SQL
    expressions over them). Declared columns absent from the source become
    NULL, as do values that the declared type can't hold (``conform_profile``
    counts them); required columns must be present. The result has exactly
    the declared columns, in order, with the declared types.
    """
    sources = _source_columns(df, name, mapping)
    return df.select(*[
        (F.lit(None) if sources[f.name] is None else sources[f.name]).try_cast(f.dataType).alias(f.name)
        for f in SCHEMAS[name].fields])


def conform_profile(sources: Mapping[str, DataFrame], mappings: Mapping[str, Mapping] | None = None) -> DataFrame:
    """How well each source fits its declared layout, one row per table and declared column.

    ``rows`` counts the table's rows, ``filled`` those with a value after
    conversion, and ``unreadable`` those whose value the declared type can't
    hold. ``mapped`` is false for optional columns that the source lacks.
    """
    out = None
    for name, df in sources.items():
        columns = _source_columns(df, name, (mappings or {}).get(name))
        counts = [F.count(F.lit(1)).alias("rows")]
        lines = []
        for i, field in enumerate(SCHEMAS[name].fields):
            source = F.lit(None) if columns[field.name] is None else columns[field.name]
            counts += [F.count(source).alias(f"given_{i}"), F.count(source.try_cast(field.dataType)).alias(f"filled_{i}")]
            lines.append(F.struct(
                F.lit(field.name).alias("column"), F.lit(columns[field.name] is not None).alias("mapped"), "rows",
                F.col(f"filled_{i}").alias("filled"), (F.col(f"given_{i}") - F.col(f"filled_{i}")).alias("unreadable")))
        row = df.agg(*counts).select(F.lit(name).alias("table"), F.inline(F.array(*lines)))
        out = row if out is None else out.unionByName(row)
    return out
