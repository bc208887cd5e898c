"""Layer statistics and Ripley's cross-K / L co-location curves.

The K function needs, for ten radii, the number of (landmark, event) pairs
within each radius. Instead of one distance join per radius, one join at the
largest radius assigns every pair to the smallest ring that holds it; ring
totals are then summed cumulatively over the ten-row radii table. Both layers
are first collapsed to distinct coordinates with multiplicities, so repeated
rows and hot spots cost one candidate pair, weighted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessella.operators import join as J


def extent(df: DataFrame, x: str = "x", y: str = "y") -> dict:
    """Least and greatest x and y and the row count (one aggregate)."""
    r = df.agg(
        F.min(x).alias("xmin"), F.min(y).alias("ymin"), F.max(x).alias("xmax"), F.max(y).alias("ymax"), F.count(F.lit(1)).alias("n")
    ).first()
    return r.asDict()


def layer_stats(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: extent, row count, width, height and box area."""
    s = df.agg(
        F.min(x).alias("xmin"), F.min(y).alias("ymin"), F.max(x).alias("xmax"), F.max(y).alias("ymax"), F.count(F.lit(1)).alias("n")
    )
    w, h = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    return s.select("xmin", "ymin", "xmax", "ymax", "n", w.alias("width"), h.alias("height"), (w * h).alias("area"))


def radii(m: float, steps: int = 10) -> list[float]:
    """r_i = i * m / steps for i = 1..steps, evaluated as written."""
    return [i * m / steps for i in range(1, steps + 1)]


def ring_index(d: F.Column, rs: list[float]) -> F.Column:
    """Smallest i (1-based) with d <= r_i, comparing with the radii themselves."""
    expr = F.lit(None).cast("int")
    for i in range(len(rs), 0, -1):
        expr = F.when(d <= F.lit(rs[i - 1]), F.lit(i)).otherwise(expr)
    return expr


def cross_pair_counts(
    spark: SparkSession,
    centres: DataFrame,
    events: DataFrame,
    rs: list[float],
    group: list[str] | None = None,
) -> DataFrame:
    """Pairs within each radius: (group..., step, radius, pairs).

    ``centres`` has cx, cy (+ group columns); ``events`` has x, y. Both are
    collapsed to weighted distinct coordinates before the single join at the
    largest radius.
    """
    group = list(group or [])
    c = centres.groupBy(*group, "cx", "cy").agg(F.count(F.lit(1)).alias("_cw"))
    e = events.groupBy("x", "y").agg(F.count(F.lit(1)).alias("_ew"))
    pairs = J.distance_join(c, e, rs[-1], distance_col="_d")
    rings = pairs.withColumn("_k", ring_index(F.col("_d"), rs)).groupBy(*group, "_k").agg(
        F.sum(F.col("_cw") * F.col("_ew")).alias("_pw")
    )
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(float(r)).alias("radius")) for i, r in enumerate(rs)])
    base = centres.select(*group).distinct() if group else spark.range(1).select()
    grid = base.select(*group, F.explode(steps).alias("_s")).select(*group, "_s.step", "_s.radius")
    j = grid.join(rings.withColumnRenamed("_k", "step"), group + ["step"], "left")
    cum = Window.partitionBy(*group).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow) if group else (
        Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return j.select(*group, "step", "radius", F.coalesce(F.sum("_pw").over(cum), F.lit(0)).cast("long").alias("pairs"))


def sampled_pair_counts(centres: DataFrame, events: DataFrame, n_events: int, rs: list[float], error: float = 0.04, fewest: int = 1000, start: int = 10_000, seed: int = 5) -> list[tuple[float, float]]:
    """For each radius the estimated pairs within it, and the share of the events that they were counted from.

    About ``start`` events are drawn first. As long as some radii that may
    hold ``fewest`` pairs could be off by more than ``error``, four times as
    many events are drawn for these. They are the small radii, so a large
    sample is never joined far out. How far off is judged by four standard
    errors, from how unevenly the sampled events have centres near them.
    """
    c = centres.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("_cw"))
    settled: list[tuple[float, float]] = []
    share = min(1.0, start / n_events)
    while len(settled) < len(rs):
        left = rs[: len(rs) - len(settled)]
        drawn = events if share == 1 else events.sample(share, seed)
        near = J.distance_join(c, drawn.groupBy("x", "y").agg(F.count(F.lit(1)).alias("_ew")), left[-1], distance_col="_d")
        around = near.groupBy("x", "y", "_ew").agg(*[F.sum(F.when(F.col("_d") <= r, F.col("_cw")).otherwise(0)).cast("double").alias(f"c{i}") for i, r in enumerate(left)])
        sums = around.agg(*[F.coalesce(F.sum(F.col("_ew") * F.col(f"c{i}") ** power), F.lit(0.0)) for power in (1, 2) for i in range(len(left))]).first()
        counts = list(zip(sums[: len(left)], sums[len(left) :]))
        while counts:
            found, squares = counts.pop()
            off = 4 * math.sqrt((1 - share) * squares)
            if share < 1 and not 0 < off <= error * found and found + off + 8 >= fewest * share:
                break
            settled.insert(0, (found / share, share))
        share = min(1.0, 4 * share)
    return settled


def l_curve(pairs: DataFrame, area: float, n_centres, n_events: float) -> DataFrame:
    """observed_k, observed_l, difference and verdict from pair counts."""
    nc = F.col(n_centres).cast("double") if isinstance(n_centres, str) else F.lit(float(n_centres))
    k = F.col("pairs").cast("double") * F.lit(float(area)) / (nc * F.lit(float(n_events)))
    out = pairs.withColumn("observed_k", k).withColumn("observed_l", F.sqrt(F.col("observed_k") / F.lit(math.pi)))
    out = out.withColumn("difference", F.col("observed_l") - F.col("radius"))
    return out.withColumn("status", F.when(F.col("difference") > 0, F.lit("Co-located")).otherwise(F.lit("Dispersed")))

