"""Borders between polygons: shared stretches, outlines of merged areas, lines cut at borders."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions import geometry as G
from tessella.operators import join as J

#: A point so near an edge (degrees, some 0.01 mm) lies on it.
ON_EDGE = 1e-10
EARTH_RADIUS_KM = 6371.0088
#: Shorter parts of a line are mere touches (km).
LEAST_KM = 1e-6


def clipped_area(parts: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Planar area that a polygon (see ``functions.geometry``) has in common with a rectangle.

    The area under each edge, within the rectangle, counts with the edge's
    direction; over a whole ring this leaves the area inside both.
    """
    height = ymax - ymin

    def under(a: Column, b: Column) -> Column:
        left, right = F.greatest(F.least(a["x"], b["x"]), xmin), F.least(F.greatest(a["x"], b["x"]), xmax)
        slope = F.try_divide(b["y"] - a["y"], b["x"] - a["x"])
        ends = [a["y"] + slope * (x - a["x"]) - ymin for x in (left, right)]
        low, high = F.least(*ends), F.greatest(*ends)
        inner = [F.least(F.greatest(e, F.lit(0.0)), height) for e in (low, high)]
        above = F.greatest(high, height) - F.greatest(low, height)
        mean = F.when(high > low, F.try_divide((inner[1] - inner[0]) * (inner[0] + inner[1]) / 2 + height * above, high - low)).otherwise(inner[0])
        return F.when((a["x"] != b["x"]) & (right > left), F.signum(b["x"] - a["x"]) * (right - left) * mean).otherwise(0.0)

    def ring(r: Column) -> Column:
        return F.abs(F.aggregate(F.sequence(F.lit(1), F.size(r) - 1), F.lit(0.0), lambda total, i: total + under(r[i - 1], r[i])))

    return F.aggregate(F.flatten(F.transform(parts, lambda p: F.transform(p, lambda r, i: F.when(i == 0, ring(r)).otherwise(-ring(r))))), F.lit(0.0), lambda a, b: a + b)


def border_pieces(shapes: DataFrame, *keep: str) -> DataFrame:
    """All edges of the shapes (parts), with the inside to their left: keep..., x1, y1, x2, y2.

    Edges are cut where a vertex of another shape lies on them, so a stretch
    that two shapes share has the same ends in both.
    """
    rings = shapes.select(*keep, F.explode("parts").alias("part")).select(*keep, F.posexplode("part").alias("place", "ring"))
    turned = (G.ring_twice_area(F.col("ring")) > 0) != (F.col("place") == 0)
    edges = rings.select(*keep, F.explode(G.line_edges(F.when(turned, F.reverse("ring")).otherwise(F.col("ring")))).alias("e")).select(*keep, "e.*")
    edges = edges.where("x1 != x2 or y1 != y2")
    boxes = edges.select("x1", "y1", "x2", "y2").distinct().withColumns({k: v for k, v in G.normalised_box("x1", "y1", "x2", "y2").items()})
    x, y, x1, y1, x2, y2 = map(F.col, ("x", "y", "x1", "y1", "x2", "y2"))
    along = ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))
    off = F.abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / F.hypot(x2 - x1, y2 - y1)
    inner = ((x != x1) | (y != y1)) & ((x != x2) | (y != y2))
    cuts = J.join_points_to_boxes(edges.select(x1.alias("x"), y1.alias("y")).distinct(), boxes).where(inner & (off <= ON_EDGE))
    cuts = cuts.groupBy("x1", "y1", "x2", "y2").agg(F.array_sort(F.collect_set(F.struct(along.alias("at"), "x", "y"))).alias("cuts"))
    ends = [F.array(F.struct(F.lit(at).alias("at"), F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y"))) for at, i in ((0.0, 1), (1.0, 2))]
    run = F.concat(ends[0], F.coalesce("cuts", F.array_compact(F.array(F.lit(None).cast("struct<at:double,x:double,y:double>")))), ends[1])
    return edges.join(cuts, ["x1", "y1", "x2", "y2"], "left").select(*keep, F.explode(G.line_edges(run)).alias("e")).select(*keep, "e.*")


def _end(i: int) -> Column:
    return F.struct(F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y"))


def neighbours(shapes: DataFrame, key: str) -> DataFrame:
    """Pairs (key, other) of shapes whose borders share a stretch of positive length, in both directions."""
    pieces = border_pieces(shapes, key)
    named = pieces.select(key, F.least(_end(1), _end(2)).alias("a"), F.greatest(_end(1), _end(2)).alias("b"))
    both = named.join(named.withColumnRenamed(key, "other"), ["a", "b"]).where(F.col(key) != F.col("other"))
    return both.select(key, "other").distinct()


def merged_borders(shapes: DataFrame, key: str) -> DataFrame:
    """The borders left when the shapes of each ``key`` are merged: key, x1, y1, x2, y2, the inside to their left.

    Shapes may meet and repeat each other but not overlap in part.
    """
    pieces = border_pieces(shapes, key)
    here, back = _end(1), _end(2)
    sides = pieces.groupBy(key, F.least(here, back).alias("a"), F.greatest(here, back).alias("b")).agg(F.sum(F.when(here < back, 1).otherwise(-1)).alias("way"))
    start, end = F.when(F.col("way") > 0, F.col("a")).otherwise(F.col("b")), F.when(F.col("way") > 0, F.col("b")).otherwise(F.col("a"))
    return sides.where("way != 0").select(key, start["x"].alias("x1"), start["y"].alias("y1"), end["x"].alias("x2"), end["y"].alias("y2"))


def traced_rings(x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> list[list[tuple[float, float]]]:
    """Closed rings of directed edges; where several go on, the sharpest left turn keeps areas apart that only touch."""
    leaving = defaultdict(list)
    for edge in sorted(zip(x1.tolist(), y1.tolist(), x2.tolist(), y2.tolist(), strict=True)):
        leaving[edge[:2]].append(edge[2:])
    rings = []
    for start in sorted(leaving):
        while leaving[start]:
            ring = [start, leaving[start].pop(0)]
            while ring[-1] != start or len(ring) < 3:
                (px, py), (x, y) = ring[-2:]
                back = np.arctan2(py - y, px - x)
                open_ = leaving[x, y]
                turn = min(range(len(open_)), key=lambda i: (back - np.arctan2(open_[i][1] - y, open_[i][0] - x)) % (2 * np.pi) or 2 * np.pi)
                ring.append(open_.pop(turn))
            rings.append(ring)
    return rings


def _signed_area(ring: list[tuple[float, float]]) -> float:
    x, y = (np.array(c) for c in zip(*ring, strict=True))
    x, y = x - x[0], y - y[0]
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def _inside(x: float, y: float, ring: list[tuple[float, float]]) -> bool:
    r = np.array(ring)
    a, b = r[:-1], r[1:]
    crosses = (a[:, 1] > y) != (b[:, 1] > y)
    a, b = a[crosses], b[crosses]
    return int((x < a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1])).sum()) % 2 == 1


def merged_outlines(shapes: DataFrame, key: str) -> DataFrame:
    """Each key's shapes merged into one: key, parts (see ``functions.geometry``), area, boundary_length. One row holds a whole outline."""

    def outline(group: pa.Table) -> pa.Table:
        ends = [group[c].to_numpy() for c in ("x1", "y1", "x2", "y2")]
        rings = [(r, _signed_area(r)) for r in traced_rings(*ends)]
        shells = sorted((a, [r]) for r, a in rings if a > 0)
        for hole in (r for r, a in rings if a <= 0):
            x, y = (hole[0][0] + hole[1][0]) / 2, (hole[0][1] + hole[1][1]) / 2
            next(p for _, p in shells if _inside(x, y, p[0])).append(hole)
        parts = [[[{"x": x, "y": y} for x, y in r] for r in p] for _, p in shells]
        length = float(np.hypot(ends[2] - ends[0], ends[3] - ends[1]).sum())
        return pa.table({key: group[key][:1], "parts": pa.array([parts]), "area": [sum(a for _, a in rings)], "boundary_length": [length]})

    kind = shapes.schema[key].dataType.simpleString()
    return merged_borders(shapes, key).groupBy(key).applyInArrow(outline, f"{key} {kind}, parts array<array<array<struct<x:double,y:double>>>>, area double, boundary_length double")


def great_circle_km(lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray) -> np.ndarray:
    lon1, lat1, lon2, lat2 = map(np.radians, (lon1, lat1, lon2, lat2))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _odd_crossings(at: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Even-odd test of points (x, y) against all edges."""
    c, d = edges[:, :2], edges[:, 2:]
    spans = (c[:, 1] > at[:, 1:]) != (d[:, 1] > at[:, 1:])
    with np.errstate(divide="ignore", invalid="ignore"):
        right = at[:, :1] < c[:, 0] + (at[:, 1:] - c[:, 1]) * (d[:, 0] - c[:, 0]) / (d[:, 1] - c[:, 1])
    return (spans & right).sum(axis=1) % 2 == 1


def _counted_km(start: np.ndarray, end: np.ndarray) -> float:
    km = great_circle_km(*start.T, *end.T)
    return float(km[km >= LEAST_KM].sum())


def _cut_length(a: np.ndarray, way: np.ndarray, edges: np.ndarray, near: np.ndarray) -> float:
    """Kilometres inside of one segment, from ``a`` along ``way``, that may meet the ``near`` ones of the edges."""
    c, d, size = near[:, :2], near[:, 2:], float(np.hypot(*way))
    s, q = d - c, c - a
    cross = way[0] * s[:, 1] - way[1] * s[:, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        t, u = (q[:, 0] * s[:, 1] - q[:, 1] * s[:, 0]) / cross, (q[:, 0] * way[1] - q[:, 1] * way[0]) / cross
    cuts = [0.0, 1.0, *t[(cross != 0) & (u >= -1e-9) & (u <= 1 + 1e-9)].tolist()]
    for p in (q, d - a):  # ends of edges that lie on the line
        on = np.abs(way[0] * p[:, 1] - way[1] * p[:, 0]) / size <= ON_EDGE
        cuts += (p[on] @ way / size**2).tolist()
    cuts = np.unique(np.clip(cuts, 0.0, 1.0))
    middle = a + ((cuts[:-1] + cuts[1:]) / 2)[:, None] * way
    p = middle[:, None] - c
    along = np.clip((p * s).sum(axis=2) / np.maximum((s**2).sum(axis=1), 1e-300), 0, 1)
    on = (np.hypot(*np.moveaxis(p - along[:, :, None] * s, 2, 0)) <= ON_EDGE).any(axis=1)
    steps = np.diff(np.r_[False, _odd_crossings(middle, edges) | on, False].astype(int))  # neighbouring parts make one
    return _counted_km(*(a + cuts[np.flatnonzero(steps == way_)][:, None] * way for way_ in (1, -1)))


def length_inside(line: np.ndarray, edges: np.ndarray) -> float:
    """Kilometres of a line (vertices) inside a polygon or on its edges (x1, y1, x2, y2).

    Most segments are nowhere near an edge and lie inside or outside as a
    whole: these are settled together, and only the others are cut.
    """
    total, moved = 0.0, (line[:-1] != line[1:]).any(axis=1)
    starts, ends = line[:-1][moved], line[1:][moved]
    lows, highs = np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:])
    at_once = max(1, (1 << 18) // max(1, len(edges)))
    for i in range(0, len(starts), at_once):
        a, b = starts[i : i + at_once], ends[i : i + at_once]
        low, high = np.minimum(a, b) - ON_EDGE, np.maximum(a, b) + ON_EDGE
        near = (highs[:, 0] >= low[:, :1]) & (lows[:, 0] <= high[:, :1]) & (highs[:, 1] >= low[:, 1:]) & (lows[:, 1] <= high[:, 1:])
        alone = ~near.any(axis=1)
        start, way = a[alone], (b - a)[alone]
        inside = _odd_crossings(start + 0.5 * way, edges)
        total += _counted_km(start[inside], (start + way)[inside])
        total += sum(_cut_length(a[k], b[k] - a[k], edges, edges[near[k]]) for k in np.flatnonzero(~alone).tolist())
    return total


def lengths_in_shapes(lines: DataFrame, shapes: DataFrame, line_key: list[str], shape_key: str) -> DataFrame:
    """Kilometres of each line (vertices) in each shape (box, edges) that holds part of it: line keys, shape key, km."""
    boxed = lines.select(*line_key, "vertices", *(v.alias(f"l_{k}") for k, v in G.bbox_cols(F.col("vertices")).items()))
    right = shapes.select(shape_key, "edges", *(F.col(k).alias(f"r_{k}") for k in ("xmin", "ymin", "xmax", "ymax")))
    pairs = J.box_pairs(boxed, right, J.choose_cell_size(shapes)).select(*line_key, shape_key, "vertices", "edges")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, km = [], []
            for name in ("vertices", "edges"):
                values = np.stack([f.to_numpy() for f in batch[name].values.flatten()], axis=1)
                runs.append((values, batch[name].offsets.to_numpy()))
            (points, p), (edges, e) = runs
            for i in range(batch.num_rows):
                km.append(length_inside(points[p[i] : p[i + 1]], edges[e[i] : e[i + 1]]))
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in [*line_key, shape_key]), pa.array(km, pa.float64())], [*line_key, shape_key, "km"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pairs.select(*line_key, shape_key).schema)
    return pairs.mapInArrow(measure, f"{schema}, km double").where("km > 0")
