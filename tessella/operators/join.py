"""Spatial joins as equi-joins on grid cells followed by exact tests.

Spark has no spatial join strategy; a theta join on a spatial predicate plans
as a nested loop. These operators turn every spatial join into

1. a cell key per row: a point falls in one cell ``(floor(x/s), floor(y/s))``;
   a shape (or a circle's grown box) is replicated to every cell its bounding
   box overlaps;
2. an equi-join on the cell key, which Catalyst plans as a broadcast hash join
   when the replicated side is measured to be small, or a sort-merge /
   shuffled hash join otherwise (AQE then splits skewed cells);
3. a bounding-box test and then the exact predicate.

Shapes whose box would cover too many cells move up to a coarser level of the
grid (cell size doubled per level), so one huge polygon cannot explode into
millions of keys; the point side carries one key per level in use. When both
sides span cells, a pair is kept only in the cell holding the lower-left
corner of the two boxes' intersection, so no ``distinct`` is needed and true
duplicate rows survive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tessella.functions import predicates as P
from tessella.functions.text import let
from tessella.session import stored

# Largest replicated side, in estimated bytes, that is shipped to every task.
BROADCAST_LIMIT_BYTES = 256 << 20
# A shape covering more cells than this moves to a coarser grid level.
MAX_CELLS_PER_SHAPE = 1024


def _box_cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: Column) -> tuple[Column, Column]:
    """Exploded cell coordinates of every cell a box overlaps (two generators)."""
    return (
        F.sequence(F.floor(xmin / size).cast("long"), F.floor(xmax / size).cast("long")),
        F.sequence(F.floor(ymin / size).cast("long"), F.floor(ymax / size).cast("long")),
    )


def explode_box_cells(
    df: DataFrame, size, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax", level=None, out=("cx", "cy")
) -> DataFrame:
    """One row per (row, cell) for every cell the row's box overlaps."""
    s = F.lit(float(size)) if not isinstance(size, Column) else size
    if level is not None:
        s = s * F.pow(F.lit(2.0), F.col(level))
    xs, ys = _box_cells(F.col(xmin), F.col(ymin), F.col(xmax), F.col(ymax), s)
    return df.withColumn(out[0], F.explode(xs)).withColumn(out[1], F.explode(ys))


def _level_for(w: Column, h: Column, size: float, max_cells: int) -> Column:
    """Smallest grid level at which a box of extent (w, h) covers at most
    about ``max_cells`` cells."""
    side = math.sqrt(max_cells) - 1.0
    ratio = F.greatest(w, h) / F.lit(size) / F.lit(side)
    return F.when(ratio <= 1.0, F.lit(0)).otherwise(F.ceil(F.log2(ratio)).cast("int"))


def choose_cell_size(shapes: DataFrame, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax", quantile: float = 0.5) -> float:
    """A cell size from the shapes' typical extent (one small aggregate)."""
    ext = F.greatest(F.col(xmax) - F.col(xmin), F.col(ymax) - F.col(ymin))
    row = shapes.agg(F.percentile_approx(ext, quantile).alias("q"), F.max(ext).alias("m")).first()
    q = row["q"] if row and row["q"] else None
    if not q or q <= 0:
        q = row["m"] if row and row["m"] else 1.0
    return float(q) if q > 0 else 1.0


def _should_broadcast(estimated_bytes: float | None, limit: int) -> bool:
    return estimated_bytes is not None and estimated_bytes <= limit


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


# Target number of edges per strip of a shape's strip index.
EDGES_PER_STRIP = 8
MAX_STRIPS = 256


def shape_strips(shapes: DataFrame, shape_id: str, edges_per_strip: int = EDGES_PER_STRIP, max_strips: int = MAX_STRIPS) -> DataFrame:
    """Cut each shape into horizontal strips, each keeping only the edges
    that overlap its band: a per-shape index that bounds the edges any
    point or segment test has to visit.

    Returns (shape_id, _k, _last, _y0, _y1, xmin, xmax, edges): strip k covers
    y in [_y0, _y1), the last strip [_y0, _y1]. Every edge crossing or
    touching a band is in that band's strip, so an even-odd ray or an edge
    test for a point of the band needs no other edges. ``xmin`` and ``xmax``
    are those of the strip's own edges, so a long slanting shape is not looked
    at for points that are merely in its box; bands without edges are left out.
    """
    h = F.col("ymax") - F.col("ymin")
    n = F.when(h > 0, F.least(F.lit(max_strips), F.greatest(F.lit(1), F.ceil(F.size("edges") / F.lit(edges_per_strip))))).otherwise(F.lit(1)).cast("int")
    st = shapes.select(shape_id, "xmin", "ymin", "xmax", "ymax", "edges", n.alias("_n"))
    st = st.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    y0 = F.col("ymin") + (F.col("ymax") - F.col("ymin")) * F.col("_k") / F.col("_n")
    y1 = F.when(F.col("_k") == F.col("_n") - 1, F.col("ymax")).otherwise(F.col("ymin") + (F.col("ymax") - F.col("ymin")) * (F.col("_k") + 1) / F.col("_n"))
    st = st.withColumn("_y0", y0).withColumn("_y1", y1)
    band = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= F.col("_y0")) & (F.least(e["y1"], e["y2"]) <= F.col("_y1")))
    st = st.select(shape_id, "_k", (F.col("_k") == F.col("_n") - 1).alias("_last"), "_y0", "_y1", band.alias("edges")).where(F.size("edges") > 0)
    xmin = F.array_min(F.transform("edges", lambda e: F.least(e["x1"], e["x2"])))
    xmax = F.array_max(F.transform("edges", lambda e: F.greatest(e["x1"], e["x2"])))
    return st.select(shape_id, "_k", "_last", "_y0", "_y1", xmin.alias("xmin"), xmax.alias("xmax"), "edges")


def in_strip(y: Column) -> Column:
    """Half-open band membership of a y value in a strip row."""
    return (y >= F.col("_y0")) & ((y < F.col("_y1")) | (F.col("_last") & (y <= F.col("_y1"))))


# Strips with more edges get no clear stretch: finding it compares them all with each other.
MAX_EDGES_FOR_STRETCH = 40


def clear_stretch() -> Column:
    """struct(width, x0, x1) of a strip row: the widest stretch inside the shape that no edge reaches into, or null.

    A point strictly within the strip's band and this stretch is inside the
    shape, so its edges need not be looked at.
    """
    left, right = (lambda e: F.least(e["x1"], e["x2"])), (lambda e: F.greatest(e["x1"], e["x2"]))
    middle = (F.col("_y0") + F.col("_y1")) / 2
    across = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) > F.col("_y0")) & (F.least(e["y1"], e["y2"]) < F.col("_y1")))

    def after(edges: Column, e: Column) -> Column:
        beyond = F.filter(edges, lambda o: right(o) > right(e))
        to = F.array_min(F.transform(beyond, left))
        inside = F.size(F.filter(beyond, lambda o: (o["y1"] > middle) != (o["y2"] > middle))) % 2 == 1
        rounding = 1e-12 * (1 + F.abs(to))
        return F.struct(F.when(inside & (to - right(e) > 2 * rounding), to - right(e)).alias("width"), (right(e) + rounding).alias("x0"), (to - rounding).alias("x1"))

    widest = let(across, lambda edges: F.array_max(F.transform(edges, lambda e: after(edges, e))))
    return F.when(F.size("edges") <= MAX_EDGES_FOR_STRETCH, F.when(widest["width"].isNotNull(), widest))


def join_points_to_shapes(
    points: DataFrame,
    shapes: DataFrame,
    shape_id: str,
    *,
    predicate: str = "covers",
    x: str = "x",
    y: str = "y",
    cell_size: float | None = None,
    max_cells: int = MAX_CELLS_PER_SHAPE,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Pairs of point rows and shapes that cover (or strictly contain) them.

    ``shapes`` needs ``shape_id``, ``xmin, ymin, xmax, ymax`` and ``edges``
    (see ``geometry.edges_of``); its other columns are carried to the output.
    Every point row is kept as often as it occurs; points with a null
    coordinate match nothing. Shapes are cut into strips (``shape_strips``),
    the strips are keyed on grid cells, and each candidate point is tested
    only against the edges of the one strip whose band holds it, and not even
    those if it lies in the strip's clear stretch (``clear_stretch``).
    """
    if predicate not in ("covers", "contains"):
        raise ValueError("predicate must be 'covers' or 'contains'")
    shapes = shapes.where(F.col("edges").isNotNull() & F.col("xmin").isNotNull())
    attrs = shapes.drop("xmin", "ymin", "xmax", "ymax", "edges").withColumnRenamed(shape_id, "_sid")
    # Read several times below, and by every batch of a stream; the geometry may come from text.
    strips = stored(shape_strips(shapes.withColumnRenamed(shape_id, "_sid"), "_sid").withColumn("_clear", clear_stretch()), "shape_strips")
    if cell_size is None:
        cell_size = choose_cell_size(strips, ymin="_y0", ymax="_y1")
    w, h = F.col("xmax") - F.col("xmin"), F.col("_y1") - F.col("_y0")
    keyed = strips.select(
        "_sid", "_k", "_last", "_y0", "_y1",
        F.col("xmin").alias("_sxmin"), F.col("xmax").alias("_sxmax"),
        F.col("_clear.x0").alias("_in0"), F.col("_clear.x1").alias("_in1"),
        _level_for(w, h, cell_size, max_cells).alias("_lvl"),
        F.size("edges").alias("_ne"),
    )
    size_l = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl"))
    ncells = (F.floor(F.col("_sxmax") / size_l) - F.floor(F.col("_sxmin") / size_l) + 1) * (
        F.floor(F.col("_y1") / size_l) - F.floor(F.col("_y0") / size_l) + 1
    )
    st = keyed.agg(
        F.collect_set("_lvl").alias("levels"),
        F.sum(ncells).alias("cells"),
        F.sum(F.col("_ne") * 32 + 64).alias("edge_bytes"),
    ).first()
    levels = sorted(st["levels"] or [0])
    small_keys = _should_broadcast((st["cells"] or 0) * 80.0, broadcast_limit)
    small_geom = _should_broadcast(float(st["edge_bytes"] or 0), broadcast_limit)

    keys = explode_box_cells(keyed.drop("_ne"), cell_size, "_sxmin", "_y0", "_sxmax", "_y1", level="_lvl")
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    if len(levels) == 1:
        pts = pts.withColumn("_lvl", F.lit(levels[0]))
    else:
        pts = pts.withColumn("_lvl", F.explode(F.array(*[F.lit(v) for v in levels])))
    ps = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl"))
    pts = pts.withColumn("cx", F.floor(F.col(x) / ps).cast("long")).withColumn("cy", F.floor(F.col(y) / ps).cast("long"))
    cand = pts.join(_maybe_broadcast(keys, small_keys), ["_lvl", "cx", "cy"]).where(
        (F.col(x) >= F.col("_sxmin")) & (F.col(x) <= F.col("_sxmax")) & in_strip(F.col(y))
    )
    clear = (F.col(x) > F.col("_in0")) & (F.col(x) < F.col("_in1")) & (F.col(y) > F.col("_y0")) & (F.col(y) < F.col("_y1"))
    cand = cand.withColumn("_within", F.coalesce(clear, F.lit(False))).drop("_lvl", "cx", "cy", "_sxmin", "_sxmax", "_last", "_y0", "_y1", "_in0", "_in1")
    geom = strips.select("_sid", "_k", "edges")
    joined = cand.join(_maybe_broadcast(geom, small_geom), ["_sid", "_k"])
    code = P.point_polygon_code(F.col(x), F.col(y), F.col("edges"))
    test = P.code_covers(code) if predicate == "covers" else P.code_contains(code)
    hits = joined.where(F.when(F.col("_within"), True).otherwise(test)).drop("edges", "_k", "_within")
    if len(attrs.columns) > 1:
        small_attrs = _should_broadcast(float(attrs.agg(F.sum(_row_bytes(attrs))).first()[0] or 0), broadcast_limit)
        hits = hits.join(_maybe_broadcast(attrs, small_attrs), "_sid")
    return hits.withColumnRenamed("_sid", shape_id)


def count_points_in_shapes(
    points: DataFrame,
    shapes: DataFrame,
    shape_id: str,
    *,
    predicate: str = "covers",
    x: str = "x",
    y: str = "y",
    weight: str | None = None,
    keep_empty: bool = False,
    out: str = "n",
    cell_size: float | None = None,
) -> DataFrame:
    """Number of point rows per shape.

    Points are first collapsed to distinct coordinates with a multiplicity
    (a partial aggregate before any shuffle), so a hot spot where many rows
    share one location is tested once, not once per row.
    """
    w = F.col(weight) if weight else F.lit(1)
    dedup = (
        points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(x).alias("_x"), F.col(y).alias("_y"))
        .agg(F.sum(w).cast("long").alias("_w"))
    )
    pairs = join_points_to_shapes(
        dedup, shapes.select(shape_id, "xmin", "ymin", "xmax", "ymax", "edges"), shape_id, predicate=predicate, x="_x", y="_y", cell_size=cell_size
    )
    counts = pairs.groupBy(shape_id).agg(F.sum("_w").alias(out))
    if keep_empty:
        counts = shapes.select(shape_id).join(counts, shape_id, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))
    return counts


def distance_join(
    centres: DataFrame,
    points: DataFrame,
    radius: float,
    *,
    cx: str = "cx",
    cy: str = "cy",
    px: str = "x",
    py: str = "y",
    strict: bool = False,
    cell_size: float | None = None,
    distance_col: str | None = "distance",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    centres_small: bool | None = None,
) -> DataFrame:
    """Pairs of centre rows and point rows within ``radius`` (planar).

    The centre side is replicated to the cells its circle's box overlaps; the
    point side gets one cell. ``strict`` selects ``< radius`` instead of
    ``<= radius``. Column names of the two sides must not clash.
    """
    r = float(radius)
    size = float(cell_size) if cell_size else max(2.0 * r, 1e-12)
    c = centres.where(F.col(cx).isNotNull() & F.col(cy).isNotNull())
    c = c.withColumn("_bx0", F.col(cx) - r).withColumn("_by0", F.col(cy) - r)
    c = c.withColumn("_bx1", F.col(cx) + r).withColumn("_by1", F.col(cy) + r)
    c = explode_box_cells(c, size, "_bx0", "_by0", "_bx1", "_by1", out=("cx_", "cy_")).drop("_bx0", "_by0", "_bx1", "_by1")
    if centres_small is None:
        n = centres.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        ncol = len(centres.columns) + 2
        cells = (math.floor(2 * r / size) + 2) ** 2
        centres_small = _should_broadcast(n * cells * ncol * 16.0, broadcast_limit)
    p = points.where(F.col(px).isNotNull() & F.col(py).isNotNull())
    p = p.withColumn("cx_", F.floor(F.col(px) / size).cast("long")).withColumn("cy_", F.floor(F.col(py) / size).cast("long"))
    joined = p.join(_maybe_broadcast(c, centres_small), ["cx_", "cy_"]).drop("cx_", "cy_")
    dx, dy = F.col(px) - F.col(cx), F.col(py) - F.col(cy)
    d2 = dx * dx + dy * dy
    cond = (F.sqrt(d2) < r) if strict else (F.sqrt(d2) <= r)
    out = joined.where(cond)
    if distance_col:
        out = out.withColumn(distance_col, F.sqrt(d2))
    return out


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes in memory, its arrays measured."""
    total = F.lit(16)
    for field in df.schema:
        value, kind = F.col(field.name), field.dataType
        while isinstance(kind, ArrayType) and isinstance(kind.elementType, ArrayType):
            value, kind = F.flatten(value), kind.elementType
        if isinstance(kind, ArrayType):
            width = 16 + 8 * len(kind.elementType) if isinstance(kind.elementType, StructType) else 16
            total += F.coalesce(F.size(value), F.lit(0)) * width
        elif isinstance(kind, StringType):
            total += F.coalesce(F.octet_length(value), F.lit(0))
        total += 16
    return total


def box_pairs(
    left: DataFrame,
    right: DataFrame,
    cell_size: float,
    *,
    l_box=("l_xmin", "l_ymin", "l_xmax", "l_ymax"),
    r_box=("r_xmin", "r_ymin", "r_xmax", "r_ymax"),
    broadcast_right: bool | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    max_cells: int = MAX_CELLS_PER_SHAPE,
) -> DataFrame:
    """Pairs of rows whose closed boxes overlap, each pair once.

    Both sides are replicated to the cells their boxes overlap; a pair is kept
    only in the cell holding the lower-left corner of the boxes' intersection.
    Callers then apply the exact predicate.

    A box over more than ``max_cells`` cells has a coarser grid level as its
    own. Two boxes meet on the coarser of their own levels: rows on their own
    level are joined with the rows of the other side that are as fine or
    finer, never finer ones with each other.
    """
    sides = []
    for df, (x0, y0, x1, y1), level in ((left, l_box, "_l_level"), (right, r_box, "_r_level")):
        sides.append(df.where(F.col(x0).isNotNull()).withColumn(level, _level_for(F.col(x1) - F.col(x0), F.col(y1) - F.col(y0), cell_size, max_cells)))
    L, R = sides
    found = R.select(F.struct("_r_level", *r_box).alias("b"), _row_bytes(right).alias("bytes")).select("b.*", "bytes")
    side = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_r_level"))
    cells = (F.floor(F.col(r_box[2]) / side) - F.floor(F.col(r_box[0]) / side) + 1) * (F.floor(F.col(r_box[3]) / side) - F.floor(F.col(r_box[1]) / side) + 1)
    size = found.agg(F.collect_set("_r_level").alias("levels"), F.sum(cells * F.col("bytes")).alias("own"), F.sum("bytes").alias("once")).first()
    levels = sorted({*size["levels"], *L.agg(F.collect_set("_l_level")).first()[0]})
    if broadcast_right is None:  # on each coarser level a box covers a few cells more
        broadcast_right = _should_broadcast(float(size["own"] or 0) + 4.0 * (len(levels) - 1) * (size["once"] or 0), broadcast_limit)

    def keyed(df: DataFrame, box: tuple[str, ...], own: str, on: str) -> DataFrame:
        """Rows by cell on their own level ('own'), on coarser ones ('above'), or on both ('all')."""
        if on == "own" or len(levels) == 1:
            df = df.withColumn("_at", F.col(own))
        else:
            fits = lambda at: (at > F.col(own)) if on == "above" else (at >= F.col(own))
            df = df.withColumn("_at", F.explode(F.filter(F.array(*map(F.lit, levels)), fits)))
        return explode_box_cells(df.drop(own), cell_size, *box, level="_at")

    pairs = keyed(L, l_box, "_l_level", "own").join(_maybe_broadcast(keyed(R, r_box, "_r_level", "all"), broadcast_right), ["_at", "cx", "cy"])
    if len(levels) > 1:
        pairs = pairs.unionByName(keyed(L, l_box, "_l_level", "above").join(_maybe_broadcast(keyed(R, r_box, "_r_level", "own"), broadcast_right), ["_at", "cx", "cy"]))
    lx0, ly0, lx1, ly1 = (F.col(c) for c in l_box)
    rx0, ry0, rx1, ry1 = (F.col(c) for c in r_box)
    side = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_at"))
    corner = (F.floor(F.greatest(lx0, rx0) / side).cast("long") == F.col("cx")) & (F.floor(F.greatest(ly0, ry0) / side).cast("long") == F.col("cy"))
    return pairs.where((lx0 <= rx1) & (rx0 <= lx1) & (ly0 <= ry1) & (ry0 <= ly1) & corner).drop("_at", "cx", "cy")


def join_points_to_boxes(
    points: DataFrame,
    boxes: DataFrame,
    *,
    x: str = "x",
    y: str = "y",
    strict: bool = False,
    cell_size: float | None = None,
    max_cells: int = MAX_CELLS_PER_SHAPE,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Pairs of point rows and axis-aligned boxes (``xmin..ymax``) holding them.

    For rectangles the box test is the exact predicate: ``strict`` keeps only
    points strictly inside, otherwise the edges count. Box columns come back
    as ``xmin, ymin, xmax, ymax`` next to the other box columns.
    """
    boxes = boxes.where(F.col("xmin").isNotNull() & F.col("ymin").isNotNull() & F.col("xmax").isNotNull() & F.col("ymax").isNotNull())
    if cell_size is None:
        cell_size = choose_cell_size(boxes)
    w, h = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    keyed = boxes.withColumn("_lvl", _level_for(w, h, cell_size, max_cells))
    size_l = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl"))
    ncells = (F.floor(F.col("xmax") / size_l) - F.floor(F.col("xmin") / size_l) + 1) * (
        F.floor(F.col("ymax") / size_l) - F.floor(F.col("ymin") / size_l) + 1
    )
    st = keyed.agg(F.collect_set("_lvl").alias("levels"), F.sum(ncells).alias("cells")).first()
    levels = sorted(st["levels"] or [0])
    small = _should_broadcast((st["cells"] or 0) * 16.0 * (len(boxes.columns) + 3), broadcast_limit)
    keys = explode_box_cells(keyed, cell_size, level="_lvl")
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    if len(levels) == 1:
        pts = pts.withColumn("_lvl", F.lit(levels[0]))
    else:
        pts = pts.withColumn("_lvl", F.explode(F.array(*[F.lit(v) for v in levels])))
    ps = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl"))
    pts = pts.withColumn("cx", F.floor(F.col(x) / ps).cast("long")).withColumn("cy", F.floor(F.col(y) / ps).cast("long"))
    j = pts.join(_maybe_broadcast(keys, small), ["_lvl", "cx", "cy"])
    if strict:
        cond = (F.col(x) > F.col("xmin")) & (F.col(x) < F.col("xmax")) & (F.col(y) > F.col("ymin")) & (F.col(y) < F.col("ymax"))
    else:
        cond = (F.col(x) >= F.col("xmin")) & (F.col(x) <= F.col("xmax")) & (F.col(y) >= F.col("ymin")) & (F.col(y) <= F.col("ymax"))
    return j.where(cond).drop("_lvl", "cx", "cy")
