"""Near-duplicate embeddings found with spherical-cap filters.

A filter is a direction; a vector passes it if its projection on it is large
enough. Close vectors pass the same filters, far ones rarely do. The directions
are all combinations of a few short codewords, one for each part of the
(rotated) vector, so a vector's filters are listed part by part, dropping
combinations that can't reach the threshold any more, and never one by one.
Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.components import connected_components
from tessella.llm.text import stored

PARTS = 3
CODES = 4
#: Filters of each code that a vector passes on average, and vectors for each filter.
PASSED, PER_FILTER = 12, 8
ROWS_AT_ONCE = 512
#: Vectors of a filter compared in one group; more are dealt to blocks, and every two blocks make a group.
BLOCK = 2048


@lru_cache(maxsize=8)
def codebook(code: int, size: int, words: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation and the codewords of each part."""
    rng = np.random.default_rng([code, size, words])
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    return rotation, [rng.standard_normal((words, len(p))) for p in np.array_split(np.arange(size), PARTS)]


def passed_filters(vectors: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every filter that a unit vector passes."""
    threshold = NormalDist().inv_cdf(1 - min(0.5, PASSED / words**PARTS))
    rows, filters = [], []
    for code in range(CODES):
        rotation, parts = codebook(code, vectors.shape[1], words)
        turned = vectors @ rotation
        scores = [t @ c.T for t, c in zip(np.array_split(turned, PARTS, axis=1), parts, strict=True)]
        best = [s.max(axis=1) for s in scores]
        row, chosen, total = np.arange(len(vectors)), np.full(len(vectors), code, np.int64), np.zeros(len(vectors))
        for i, score in enumerate(scores):
            sums = total[:, None] + score[row]
            at, word = np.nonzero(sums + sum(best[i + 1 :], np.zeros(len(vectors)))[row][:, None] >= threshold)
            row, chosen, total = row[at], chosen[at] * words + word, sums[at, word]
        rows.append(row)
        filters.append(chosen * CODES + code)
    return np.concatenate(rows), np.concatenate(filters)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from lists of equal length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links within one block of a filter or between two: per vector its number of partners not met under an earlier filter, and one vector it hangs on."""
    vectors, ids, weight = matrix(table["embedding"]), table["vec_id"].to_numpy(), table["copies"].to_numpy()
    this, lists = table["filter"][0].as_py(), table["filters"].combine_chunks()
    block, alone = table["block"].to_numpy(), table["low"][0] == table["high"][0]
    near = lambda a, b: (vectors[a] @ vectors[b].T >= cosine) & (alone | (block[a][:, None] != block[b]))
    some = np.zeros(len(ids), bool)
    for at in range(0, len(ids), ROWS_AT_ONCE):
        some[at : at + ROWS_AT_ONCE] = near(slice(at, at + ROWS_AT_ONCE), slice(None)).sum(axis=1) > alone  # itself
    keep = np.flatnonzero(some)
    if not len(keep):
        return pa.table({"vec_id": ids[:0], "links": weight[:0], "hub": ids[:0]})
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    earlier = lists.flatten().to_numpy()
    mine = (earlier < this) & some[owner]
    _, column, holders = np.unique(earlier[mine], return_inverse=True, return_counts=True)
    mine[mine] = holders[column] > 1  # others can't have brought two vectors together
    known, column = np.unique(earlier[mine], return_inverse=True)
    met = np.zeros((len(ids), len(known)), np.float32)
    met[owner[mine], column] = 1
    links, hub, open_ = np.zeros(len(keep), np.int64), np.full(len(ids), -1), keep
    for at in range(0, len(keep), ROWS_AT_ONCE):
        rows = keep[at : at + ROWS_AT_ONCE]
        new = near(rows, keep) & (met[rows] @ met[keep].T == 0) & (rows[:, None] != keep)
        links[at : at + ROWS_AT_ONCE] = new @ weight[keep]
    while len(open_):
        first, open_ = open_[0], open_[1:]
        hub[first], edge = first, [first]
        while edge and len(open_):
            hit = near([edge.pop()], open_)[0]
            hub[open_[hit]] = first
            edge += list(open_[hit])
            open_ = open_[~hit]
    return pa.table({"vec_id": ids[keep], "links": links, "hub": ids[hub[keep]]})


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what is linked.

    Takes vec_id and embedding; returns one row per input row: vec_id, n_links
    (other rows linked directly), component_id (smallest vec_id reachable) and
    kept (is that itself). Vectors that are null, empty, zero, or hold null or
    non-finite numbers link with nothing, nor do vectors of different length.
    Equal vectors are compared once and counted each. Rows with a null vec_id
    are linked like any other but never name a group; different vectors may
    share a vec_id. Other columns are ignored.

    No pair below ``cosine`` is linked. Pairs at it are missed about once in a
    hundred times, closer ones hardly ever. The number of filters follows the
    number of vectors, so that as many of them share a filter at any size.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = "array<float>" if single else "array<double>"  # compared in double precision, but sent as it came
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = whole.where(usable)
    distinct = good.groupBy("embedding").agg(F.min("vec_id").alias("name"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("vec_id", F.monotonically_increasing_id()), "distinct_vectors")  # a number of its own for each
    words = max(3, round((distinct.count() / PER_FILTER) ** (1 / PARTS)))

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for at in range(0, part.num_rows, ROWS_AT_ONCE):
                    rows = part.slice(at, ROWS_AT_ONCE)
                    row, passed = passed_filters(matrix(rows["embedding"]), words)
                    passed = passed[np.lexsort((passed, row))]
                    ends = np.r_[0, np.cumsum(np.bincount(row, minlength=rows.num_rows))].astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(passed))
                    yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["copies"], rows["embedding"], lists], ["vec_id", "copies", "embedding", "filters"])

    listed = stored(distinct.select("vec_id", "copies", "embedding").mapInArrow(filters, f"vec_id long, copies long, embedding {kind}, filters array<long>"), "vector_filters")
    passed = listed.select("*", F.explode("filters").alias("filter"), F.size("embedding").alias("size"))
    large = stored(passed.groupBy("size", "filter").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1"), "large_filters")
    dealt = passed.join(large, ["size", "filter"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")
    met = dealt.groupBy("size", "filter", "low", "high").applyInArrow(lambda t: compare(t, cosine), "vec_id long, links long, hub long")
    met = stored(met, "vector_links")
    links = met.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(met.select(F.col("vec_id").alias("a"), F.col("hub").alias("b")))
    grouped = distinct.join(links, "vec_id", "left").join(roots, distinct["vec_id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "vec_id"))
    first = grouped.groupBy("root").agg(F.min("name").alias("component_id"))
    named = grouped.join(first, "root").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = good.join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = whole.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
