"""Keyed merge of trip batches into a stored trip table.

Each batch is reduced to one version per trip_id, the latest or the first, and
written to a folder of its own, which nothing rewrites later; reading the table
picks that version among all batches. A batch counts once Spark has marked its
folder complete, so a stop during a write loses nothing and the replay simply
writes that folder again. ``compact`` merges the batches gathered so far into
a new table when reading gets slow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.storage import names_in

BATCH = "batch_id="
Pick = Callable[[DataFrame], DataFrame]


def latest_version(df: DataFrame) -> DataFrame:
    """The row of each trip_id that was received last."""
    return _one_per_trip(df, F.col("received_at"))


def first_version(df: DataFrame) -> DataFrame:
    """The row of each trip_id that was received first."""
    return _one_per_trip(df, -F.unix_micros("received_at"))


def _one_per_trip(df: DataFrame, rank: F.Column) -> DataFrame:
    """The row of greatest ``rank`` per trip_id. Of several, the one with the
    fewest nulls, so a damaged re-send never replaces a whole row, then the
    greatest by its columns from left to right: the order of rows and the cut
    into batches make no difference. Few trips have several rows, so rows are
    sorted and compared only after the shuffle."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in df.columns), F.lit(0))
    best = F.max(F.struct(rank.alias("_rank"), filled.alias("_filled"), F.struct(*df.columns).alias("_row")))
    return df.repartition("trip_id").groupBy("trip_id").agg(best.alias("_best")).select("_best._row.*")


def committed_batches(table: str) -> set[int]:
    """Batch ids whose rows are completely in ``table``."""
    found = [n for n in names_in(table) if n.startswith(BATCH)]
    return {int(n.removeprefix(BATCH)) for n in found if "_SUCCESS" in names_in(f"{table}/{n}")}


def merge_batch(table: str, batch: DataFrame, batch_id: int, pick: Pick = latest_version) -> None:
    """Add one batch to the stored table; a batch that is there already is left alone."""
    if batch_id not in committed_batches(table):
        pick(batch).write.mode("overwrite").parquet(f"{table}/{BATCH}{batch_id}")


def read_merged(spark: SparkSession, table: str, schema: str, pick: Pick = latest_version) -> DataFrame:
    """One version of every trip, the latest unless ``pick`` says otherwise; columns that only some batches have are null in the others."""
    batches = sorted(committed_batches(table))
    if not batches:
        return spark.createDataFrame([], schema)
    stored = spark.read.option("mergeSchema", "true").parquet(*(f"{table}/{BATCH}{b}" for b in batches))
    return pick(stored)


def compact(spark: SparkSession, table: str, target: str, schema: str) -> None:
    """Write the merged rows of ``table`` to the new table ``target`` as its last batch; later batches can follow there."""
    last = max(committed_batches(table), default=0)
    read_merged(spark, table, schema).write.parquet(f"{target}/{BATCH}{last}")
