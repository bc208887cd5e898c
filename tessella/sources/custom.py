"""Caller-supplied record mappers and geometry functions.

``map_records`` loads features with a user function that turns one input
record into any number of output features; it runs per Arrow batch with
``mapInPandas`` so the user code sees plain Python values while Spark
partitions the work. ``map_points`` applies a per-geometry function written
with Column expressions, which keeps it inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


def map_records(df: DataFrame, mapper: Callable[[dict], Iterable[dict]], schema: StructType) -> DataFrame:
    """Apply ``mapper(record) -> iterable of feature dicts`` to every row."""
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                rows.extend(mapper(rec))
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, schema)


def map_points(df: DataFrame, fn: Callable[[Column, Column], tuple[Column, Column]], x: str = "x", y: str = "y") -> DataFrame:
    """Replace each point (x, y) by ``fn(x, y)``, keeping every other column;
    the point's box is the new point itself."""
    nx, ny = fn(df[x], df[y])
    return df.withColumn("_nx", nx).withColumn("_ny", ny).drop(x, y).withColumnRenamed("_nx", x).withColumnRenamed("_ny", y)


def swap_axes(x: Column, y: Column) -> tuple[Column, Column]:
    """The axis swap: (x, y) -> (y, x)."""
    return y, x
