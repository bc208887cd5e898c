"""Sorted per-group lists built without sorting a whole group in one task.

Pairs are range-partitioned by (group, value), so a large group spans many
partitions in value order; each partition collects and sorts only its own
chunk of the group, and the chunks are concatenated in partition order. The
final row still holds the whole list, but no task sorts more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import stored


def sorted_lists(pairs: DataFrame, key: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """(key, out = ascending list of every value of the key, repeats kept)."""
    n = partitions or int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cutting into ranges reads the pairs twice, which must not run their join twice.
    ranged = stored(pairs.select(key, value), "list_values").repartitionByRange(n, key, value).withColumn("_part", F.spark_partition_id())
    chunks = ranged.groupBy(key, "_part").agg(F.sort_array(F.collect_list(value)).alias("_chunk"))
    merged = chunks.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_part", "_chunk"))).alias("_chunks"))
    return merged.select(key, F.flatten(F.transform("_chunks", lambda c: c["_chunk"])).alias(out))
