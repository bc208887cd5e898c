"""The shapes over each point, as one list per point.

Where shapes overlap, a row for every pair of a point and a shape is costly to
make and to shuffle. Here a task takes its share of the points with all shapes,
and looks at each shape's edges for all points in its box at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points that are compared with the edges of a shape at once, times its edges.
TESTS_AT_ONCE = 1 << 20


def covered(x: np.ndarray, y: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether a shape covers each point: inside by the even-odd rule, or on an edge (rows x1, y1, x2, y2)."""
    x1, y1, x2, y2 = edges.T
    x, y = x[:, None], y[:, None]
    rise = (x2 - x1) * (y - y1)
    on = (rise == (y2 - y1) * (x - x1)) & (x >= np.minimum(x1, x2)) & (x <= np.maximum(x1, x2)) & (y >= np.minimum(y1, y2)) & (y <= np.maximum(y1, y2))
    level = np.where(y1 == y2, 1.0, y2 - y1)  # level edges are never crossed
    crossed = ((y1 > y) != (y2 > y)) & (x < rise / level + x1)
    return on.any(axis=1) | (crossed.sum(axis=1) % 2 == 1)


def covering_shapes(points: DataFrame, shapes: DataFrame, shape_id: str, x: str, y: str, out: str, groups: int) -> DataFrame:
    """``points`` that some shape covers, with the list ``out`` of these shapes' ids.

    ``shapes`` needs ``xmin, ymin, xmax, ymax`` and ``edges``. Points are dealt to
    ``groups`` shares, each with all shapes, so this suits shapes that fit in memory.
    """
    kind = shapes.schema[shape_id].dataType.simpleString()

    def find(held: pa.Table, asked: pa.Table) -> pa.Table:
        order = np.argsort(held[y].to_numpy(), kind="stable")
        px, py = held[x].to_numpy()[order], held[y].to_numpy()[order]
        lists = asked["edges"].combine_chunks()
        ends, flat = lists.offsets.to_numpy(), np.column_stack([lists.values.field(c).to_numpy() for c in ("x1", "y1", "x2", "y2")])
        box = {c: asked[c].to_numpy() for c in ("xmin", "ymin", "xmax", "ymax")}
        first, last = np.searchsorted(py, box["ymin"]), np.searchsorted(py, box["ymax"], "right")
        spots, hits = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for s in np.flatnonzero(first < last):
            near = first[s] + np.flatnonzero((px[first[s] : last[s]] >= box["xmin"][s]) & (px[first[s] : last[s]] <= box["xmax"][s]))
            edges = flat[ends[s] : ends[s + 1]]
            step = max(1, TESTS_AT_ONCE // max(1, len(edges)))
            for part in (near[i : i + step] for i in range(0, len(near), step)):
                inside = part[covered(px[part], py[part], edges)]
                spots.append(inside)
                hits.append(np.full(len(inside), s))
        spots, hits = np.concatenate(spots), np.concatenate(hits)
        by_spot = np.argsort(spots, kind="stable")
        found, counts = np.unique(spots, return_counts=True)
        ids = pa.LargeListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)]), asked[shape_id].combine_chunks().take(pa.array(hits[by_spot])))
        rows = held.drop_columns(["_group"]).take(pa.array(order[found]))
        return rows.append_column(out, ids.cast(pa.list_(ids.type.value_type)))

    dealt = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("_group", F.pmod(F.xxhash64(*points.columns), F.lit(groups)))
    asked = shapes.where(F.col("edges").isNotNull() & F.col("xmin").isNotNull()).select(shape_id, "xmin", "ymin", "xmax", "ymax", "edges")
    asked = asked.withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    return dealt.groupBy("_group").cogroup(asked.groupBy("_group")).applyInArrow(find, f"{fields}, {out} array<{kind}>")
