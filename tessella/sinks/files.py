"""Write rendered images and vector maps as files, from the executors.

Each row of an image or SVG table becomes one file with a fixed name derived
from its keys, written by the task that holds the row. A retried task simply
rewrites the same file, so retries and reruns are harmless. The target folder
must be shared storage visible to every executor (on a cluster, a folder
below ``spark.checkpoint.dir`` or another shared path).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessella.storage import open_store

WRITTEN_SCHEMA = StructType([StructField("name", StringType()), StructField("path", StringType()), StructField("bytes", LongType())])


def _writer(folder: str, content_col: str, binary: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies = [bytes(body) if binary else str(body).encode("utf-8") for body in pdf[content_col]]
            yield pd.DataFrame(save(folder, zip(pdf["_name"], bodies)), columns=["name", "path", "bytes"])

    return run


def save(folder: str, files: Iterable[tuple[str, bytes]]) -> list[tuple[str, str, int]]:
    """Write named contents to a folder on any storage; returns (name, path within the storage, bytes) of each."""
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    written = []
    for name, data in files:
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(data)
        written.append((name, f"{root}/{name}", len(data)))
    return written


def write_files(df: DataFrame, folder: str, name_col, content_col: str, binary: bool = True) -> DataFrame:
    """Write each row's ``content_col`` to ``folder/<name>``; returns the
    (name, path, bytes) of every written file. Runs when the result is read."""
    src = df.select(name_col.alias("_name") if not isinstance(name_col, str) else F.col(name_col).alias("_name"), content_col)
    return src.mapInPandas(_writer(folder, content_col, binary), WRITTEN_SCHEMA)


def tile_name(prefix: str, ext: str) -> F.Column:
    """Fixed file name of a tile: ``<prefix>-<tile_x>-<tile_y>.<ext>``."""
    return F.concat(F.lit(prefix + "-"), F.col("tile_x").cast("string"), F.lit("-"), F.col("tile_y").cast("string"), F.lit("." + ext))
