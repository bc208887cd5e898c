"""Counts of points in many boxes that overlap, without making the pairs.

Where boxes overlap, pairs of points and boxes grow with both tables. A count
needs none of them: with points in order of x, those of a box lie between two
places, and sorted blocks of points tell how many of them have a fitting y.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that the values of the period column are dealt to; each gets a copy of the boxes.
GROUPS = 256
BOX = ["xmin", "ymin", "xmax", "ymax"]


def points_in_boxes(x: np.ndarray, y: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Number of points in each box (rows xmin, ymin, xmax, ymax), edges included."""
    n, by_x, by_y = len(x), np.argsort(x), np.argsort(y)
    place = np.empty(n, np.int64)
    place[by_y] = np.arange(n)
    place = place[by_x]
    first, last = np.searchsorted(x[by_x], boxes[:, 0]), np.searchsorted(x[by_x], boxes[:, 2], "right")
    low, high = np.searchsorted(y[by_y], boxes[:, 1]), np.searchsorted(y[by_y], boxes[:, 3], "right")
    found = np.zeros(len(boxes), np.int64)
    some = np.flatnonzero((first < last) & (low < high))
    low, high = low[some], high[some]
    # The first i points are one block of 2**k points for each bit k of i. Keys are in order of y within each block.
    for k in range(n.bit_length()):
        keys = np.sort((np.arange(n) >> k) * n + place, kind="stable")
        for end, sign in ((last[some], 1), (first[some], -1)):
            has = (end >> k) & 1 == 1
            start = ((end[has] >> k) - 1) * n
            found[some[has]] += sign * (np.searchsorted(keys, start + high[has]) - np.searchsorted(keys, start + low[has]))
    return found


def count_points_in_boxes(points: DataFrame, boxes: DataFrame, box_id: str, period: str, out: str = "n", groups: int = GROUPS) -> DataFrame:
    """Points (x, y) in each box, edges included, for every value of ``period``: box_id, period, count; zeros are left out.

    Every box row counts for itself; points and boxes with nulls count nowhere.
    A task holds the boxes and the points of some periods, so this suits boxes
    that fit in memory and points spread over many periods.
    """
    fields = {f.name: f.dataType.simpleString() for f in [*boxes.schema, *points.schema]}

    def count(held: pa.Table, asked: pa.Table) -> pa.Table:
        corners = np.column_stack([asked[c].to_numpy() for c in BOX])
        periods = held[period].combine_chunks().dictionary_encode()
        order = np.argsort(periods.indices.to_numpy(), kind="stable")
        x, y = held["x"].to_numpy()[order], held["y"].to_numpy()[order]
        ends = np.cumsum(np.bincount(periods.indices.to_numpy(), minlength=len(periods.dictionary)))
        rows, which, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            found = points_in_boxes(x[start:end], y[start:end], corners)
            rows.append(np.flatnonzero(found))
            which.append(np.full(len(rows[-1]), i))
            counts.append(found[rows[-1]])
        return pa.table({box_id: asked[box_id].take(pa.array(np.concatenate(rows))), period: periods.dictionary.take(pa.array(np.concatenate(which))), out: np.concatenate(counts)})

    held = points.select(period, "x", "y").na.drop().withColumn("_group", F.pmod(F.xxhash64(period), F.lit(groups)))
    asked = boxes.select(box_id, *(F.col(c).cast("double").alias(c) for c in BOX)).na.drop(subset=BOX).withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    return held.groupBy("_group").cogroup(asked.groupBy("_group")).applyInArrow(count, f"{box_id} {fields[box_id]}, {period} {fields[period]}, {out} long")
