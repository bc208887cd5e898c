"""Maps as distributed pixel tables.

An image is a table ``(px, py, value...)`` until it is encoded; ``py`` counts
upward from the grid's lower edge. Rasterising, smoothing, colouring,
overlaying and tiling are all column expressions, explodes and group-bys, so a
map of any number of features is computed in parallel and only the finished
pixel table (bounded by the image size) reaches the encoder.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Named base colours for ``colorize`` as (red, green, blue).
NAMED_COLOURS = {"red": (255, 0, 0), "green": (0, 255, 0), "blue": (0, 0, 255)}


@dataclass(frozen=True)
class Grid:
    """A w x h pixel grid over the box (xmin, ymin, xmax, ymax)."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float
    w: int
    h: int

    @property
    def span_x(self) -> float:
        """Width in degrees, rounded to the precision the bounds are written
        in, so it equals the decimal difference (0.56, not 0.5600000000000023)."""
        return round(self.xmax - self.xmin, 9)

    @property
    def span_y(self) -> float:
        return round(self.ymax - self.ymin, 9)


def _c(v) -> Column:
    return F.col(v) if isinstance(v, str) else v


def inside_grid(x, y, g: Grid, strict: bool = False) -> Column:
    x, y = _c(x), _c(y)
    if strict:
        return (x > g.xmin) & (x < g.xmax) & (y > g.ymin) & (y < g.ymax)
    return (x >= g.xmin) & (x <= g.xmax) & (y >= g.ymin) & (y <= g.ymax)


def pixel_x(x, g: Grid) -> Column:
    return F.least(F.lit(g.w - 1), F.floor((_c(x) - F.lit(g.xmin)) / F.lit(g.span_x) * F.lit(g.w))).cast("int")


def pixel_y(y, g: Grid) -> Column:
    return F.least(F.lit(g.h - 1), F.floor((_c(y) - F.lit(g.ymin)) / F.lit(g.span_y) * F.lit(g.h))).cast("int")


def count_pixels(points: DataFrame, g: Grid, x="x", y="y", strict: bool = False, out: str = "n") -> DataFrame:
    """Points per pixel; points outside the grid are dropped. The count is a
    partial aggregate, so a hot spot collapses before the shuffle."""
    p = points.where(inside_grid(x, y, g, strict))
    return p.groupBy(pixel_x(x, g).alias("px"), pixel_y(y, g).alias("py")).agg(F.count(F.lit(1)).alias(out))


def _seq(lo: Column, hi: Column) -> Column:
    """Ascending integer sequence lo..hi, empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def centre_x(px: Column, x0: float, span_x: float, w: int) -> Column:
    return F.lit(x0) + (px + F.lit(0.5)) * F.lit(span_x) / F.lit(w)


def centre_y(py: Column, y0: float, span_y: float, h: int) -> Column:
    return F.lit(y0) + (py + F.lit(0.5)) * F.lit(span_y) / F.lit(h)


def fill_pixels(shapes: DataFrame, key: str, x0: float, y0: float, span_x: float, span_y: float, w: int, h: int) -> DataFrame:
    """Pixels whose centre a shape covers (even-odd inside, or on an edge).

    Scan-line fill: for each pixel row the shape overlaps, the crossings of
    the row's centre line with the shape's edges are sorted and paired into
    spans; horizontal edges and vertices on the line add their own spans. The
    cost is rows x edges per shape instead of pixels x edges.
    Needs ``key``, ``ymin``, ``ymax`` and ``edges``; returns (key, px, py).
    """
    dy = span_y / h
    dx = span_x / w
    py0 = F.greatest(F.lit(0), F.floor((F.col("ymin") - y0) / dy - 0.5).cast("int"))
    py1 = F.least(F.lit(h - 1), F.ceil((F.col("ymax") - y0) / dy - 0.5).cast("int"))
    rows = shapes.select(key, "edges", F.explode(_seq(py0, py1)).alias("py"))
    rows = rows.withColumn("_yc", centre_y(F.col("py"), y0, span_y, h))
    yc = F.col("_yc")
    crossings = F.array_sort(
        F.transform(
            F.filter("edges", lambda e: (e["y1"] > yc) != (e["y2"] > yc)),
            lambda e: (e["x2"] - e["x1"]) * (yc - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"],
        )
    )
    rows = rows.withColumn("_xs", crossings)
    xs = F.col("_xs")
    nspan = F.floor(F.size(xs) / 2).cast("int")
    spans = F.transform(_seq(F.lit(0), nspan - 1), lambda k: F.struct(xs[k * 2].alias("a"), xs[k * 2 + 1].alias("b")))
    flat = F.transform(
        F.filter("edges", lambda e: (e["y1"] == yc) & (e["y2"] == yc)),
        lambda e: F.struct(F.least(e["x1"], e["x2"]).alias("a"), F.greatest(e["x1"], e["x2"]).alias("b")),
    )
    verts = F.transform(F.filter("edges", lambda e: e["y1"] == yc), lambda e: F.struct(e["x1"].alias("a"), e["x1"].alias("b")))
    rows = rows.withColumn("_sp", F.concat(spans, flat, verts))

    def span_pixels(s):
        lo = F.greatest(F.lit(0), F.floor((s["a"] - x0) / dx - 0.5).cast("int"))
        hi = F.least(F.lit(w - 1), F.ceil((s["b"] - x0) / dx - 0.5).cast("int"))
        return F.filter(
            _seq(lo, hi),
            lambda p: (centre_x(p, x0, span_x, w) >= s["a"]) & (centre_x(p, x0, span_x, w) <= s["b"]),
        )

    rows = rows.withColumn("_px", F.array_distinct(F.flatten(F.transform("_sp", span_pixels))))
    rows = rows.select(key, F.explode("_px").alias("px"), "py")
    return rows.select(key, F.col("px").cast("int"), F.col("py").cast("int"))


def touched_pixels(rects: DataFrame, key: str, g: Grid) -> DataFrame:
    """Every pixel that a rectangle touches, so that small ones stay visible.

    Needs ``key``, ``xmin``, ``ymin``, ``xmax``, ``ymax``; returns (key, px, py).
    """
    here = (F.col("xmax") >= g.xmin) & (F.col("xmin") <= g.xmax) & (F.col("ymax") >= g.ymin) & (F.col("ymin") <= g.ymax)
    rows = F.sequence(F.greatest(F.lit(0), pixel_y("ymin", g)), pixel_y("ymax", g))
    columns = F.sequence(F.greatest(F.lit(0), pixel_x("xmin", g)), pixel_x("xmax", g))
    spans = rects.where(here).select(key, F.explode(rows).alias("py"), columns.alias("_xs"))
    return spans.select(key, F.explode("_xs").alias("px"), "py")


def outline_pixels(segments: DataFrame, g: Grid, key: str | None = None) -> DataFrame:
    """Pixels touched by segments struct columns x1, y1, x2, y2 (one row each).

    Each segment is clipped to the grid box and sampled at pixel steps, so a
    long segment costs its length in pixels, never more than the grid allows.
    Returns distinct (key?, px, py).
    """
    fx1 = (F.col("x1") - g.xmin) / g.span_x * g.w
    fy1 = (F.col("y1") - g.ymin) / g.span_y * g.h
    fx2 = (F.col("x2") - g.xmin) / g.span_x * g.w
    fy2 = (F.col("y2") - g.ymin) / g.span_y * g.h
    s = segments.select(*([key] if key else []), fx1.alias("_x1"), fy1.alias("_y1"), fx2.alias("_x2"), fy2.alias("_y2"))
    ddx, ddy = F.col("_x2") - F.col("_x1"), F.col("_y2") - F.col("_y1")

    def t_range(p0: Column, d: Column, hi: float):
        # Parameter interval where p0 + t*d lies in [0, hi].
        ta = F.when(d == 0, F.when((p0 >= 0) & (p0 <= hi), F.lit(-math.inf)).otherwise(F.lit(math.inf))).otherwise(
            F.least((F.lit(0.0) - p0) / d, (F.lit(hi) - p0) / d)
        )
        tb = F.when(d == 0, F.when((p0 >= 0) & (p0 <= hi), F.lit(math.inf)).otherwise(F.lit(-math.inf))).otherwise(
            F.greatest((F.lit(0.0) - p0) / d, (F.lit(hi) - p0) / d)
        )
        return ta, tb

    ax, bx = t_range(F.col("_x1"), ddx, float(g.w))
    ay, by = t_range(F.col("_y1"), ddy, float(g.h))
    s = s.withColumn("_t0", F.greatest(F.lit(0.0), ax, ay)).withColumn("_t1", F.least(F.lit(1.0), bx, by))
    s = s.where(F.col("_t0") <= F.col("_t1"))
    length = (F.col("_t1") - F.col("_t0")) * F.greatest(F.abs(ddx), F.abs(ddy))
    s = s.withColumn("_n", F.ceil(length).cast("int") + 1)
    s = s.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n"))))
    t = F.col("_t0") + (F.col("_t1") - F.col("_t0")) * F.col("_i") / F.col("_n")
    px = F.least(F.lit(g.w - 1), F.greatest(F.lit(0), F.floor(F.col("_x1") + t * ddx))).cast("int")
    py = F.least(F.lit(g.h - 1), F.greatest(F.lit(0), F.floor(F.col("_y1") + t * ddy))).cast("int")
    return s.select(*([key] if key else []), px.alias("px"), py.alias("py")).distinct()


def binomial_kernel(radius: int) -> list[tuple[int, int, int]]:
    """Integer (dx, dy, weight) offsets of a (2r+1)^2 binomial smoothing kernel."""
    row = [math.comb(2 * radius, k) for k in range(2 * radius + 1)]
    return [(i - radius, j - radius, row[i] * row[j]) for i in range(len(row)) for j in range(len(row))]


def smooth(pixels: DataFrame, radius: int, w: int, h: int, value: str = "n", out: str = "weight") -> DataFrame:
    """Spread each pixel's value over its neighbours with a binomial kernel."""
    k = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("k")) for a, b, c in binomial_kernel(radius)])
    e = pixels.select("px", "py", value, F.explode(k).alias("_k"))
    e = e.select((F.col("px") + F.col("_k.dx")).alias("px"), (F.col("py") + F.col("_k.dy")).alias("py"), (F.col(value) * F.col("_k.k")).alias("_v"))
    e = e.where((F.col("px") >= 0) & (F.col("px") < w) & (F.col("py") >= 0) & (F.col("py") < h))
    return e.groupBy("px", "py").agg(F.sum("_v").cast("double").alias(out))


def pack_argb(a, r, g, b) -> Column:
    a, r, g, b = (_c(v).cast("long") for v in (a, r, g, b))
    return F.shiftleft(a, 24).bitwiseOR(F.shiftleft(r, 16)).bitwiseOR(F.shiftleft(g, 8)).bitwiseOR(b)


def argb_channel(argb, shift: int) -> Column:
    return F.shiftright(_c(argb), shift).bitwiseAND(F.lit(255))


def colorize(weight, max_weight, colour: str = "red") -> Column:
    """Opaque colour whose named channel rises with weight/max: ceil(255*ratio),
    so every positive weight is visible and the busiest pixel is full."""
    ratio = _c(weight).cast("double") / _c(max_weight).cast("double")
    level = F.ceil(F.lit(255.0) * ratio)
    r, g, b = (level if base else F.lit(0) for base in NAMED_COLOURS[colour])
    return pack_argb(F.lit(255), r, g, b)


def color_ramp(weight, max_weight, r: int, g: int, b: int, a: int, channel: str = "red", invert: bool = False) -> Column:
    """Base RGBA colour with one channel replaced by a 0-255 ramp of weight/max."""
    ratio = _c(weight).cast("double") / _c(max_weight).cast("double")
    if invert:
        ratio = F.lit(1.0) - ratio
    level = F.round(F.lit(255.0) * ratio).cast("int")
    chans = {"alpha": F.lit(a), "red": F.lit(r), "green": F.lit(g), "blue": F.lit(b)}
    chans[channel] = level
    return pack_argb(chans["alpha"], chans["red"], chans["green"], chans["blue"])


def _round_half_up(c: Column) -> Column:
    return F.floor(c + F.lit(0.5))


def overlay(back: DataFrame, front: DataFrame) -> DataFrame:
    """Source-over composite of two (px, py, argb) layers, pixel by pixel."""
    b = back.select("px", "py", F.col("argb").alias("_b"))
    f = front.select("px", "py", F.col("argb").alias("_f"))
    j = b.join(f, ["px", "py"], "full_outer")
    af = argb_channel("_f", 24) / 255.0
    ab = argb_channel("_b", 24) / 255.0
    oa = af + ab * (F.lit(1.0) - af)

    def blend(shift):
        cf, cb = argb_channel("_f", shift), argb_channel("_b", shift)
        return _round_half_up((cf * af + cb * ab * (F.lit(1.0) - af)) / oa)

    mixed = pack_argb(_round_half_up(oa * 255.0), blend(16), blend(8), blend(0))
    argb = F.when(F.col("_f").isNull(), F.col("_b")).when(F.col("_b").isNull(), F.col("_f")).otherwise(mixed)
    return j.select("px", "py", argb.alias("argb"))


def to_tiles(pixels: DataFrame, tile_w: int, tile_h: int) -> DataFrame:
    """Split a pixel table into tiles with local pixel coordinates."""
    return pixels.select(
        F.floor(F.col("px") / tile_w).cast("int").alias("tile_x"),
        F.floor(F.col("py") / tile_h).cast("int").alias("tile_y"),
        (F.col("px") % tile_w).cast("int").alias("px"),
        (F.col("py") % tile_h).cast("int").alias("py"),
        *[c for c in pixels.columns if c not in ("px", "py")],
    )


def mosaic(tiles: DataFrame, tile_w: int, tile_h: int) -> DataFrame:
    """Offset tile pixels by their tile origin back to global coordinates."""
    rest = [c for c in tiles.columns if c not in ("px", "py", "tile_x", "tile_y")]
    return tiles.select(
        (F.col("tile_x") * tile_w + F.col("px")).cast("int").alias("px"),
        (F.col("tile_y") * tile_h + F.col("py")).cast("int").alias("py"),
        *rest,
    )
