"""Map jobs: pixel tables, colouring, overlays, tiles, PNG and SVG output.

Maps stay distributed pixel tables until the last step; only the encoder sees
one image (or tile) at a time, bounded by its pixel size. Files are written
below the session's checkpoint folder unless a folder is given.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import crs
from tessella.functions import geometry as G
from tessella.operators import raster as R
from tessella.operators.render import base64_text, render_images
from tessella.session import new_table_path, stored
from tessella.sinks.files import tile_name, write_files
from tessella.sinks.vector import write_svg
from tessella.sources import layers as L
from tessella.sources.swath import swath_points

# The city grid: 1000 x 1000 pixels over the study box C.
CITY_GRID = R.Grid(*L.CITY_BOX, 1000, 1000)
# The US map: 1000 x 600 pixels over the continental bounds.
US_GRID = R.Grid(*L.US_BOUNDS, 1000, 600)
# Spans of C in degrees as written for pixel centres.
CITY_SPAN_X, CITY_SPAN_Y = 0.56, 0.43


def _pickups(spark, sf_dir):
    return L.pickups(L.read_table(spark, sf_dir, "trips"))


def _with_max(pixels: DataFrame, value: str, out: str) -> DataFrame:
    """Attach the table-wide maximum of ``value`` (a one-row aggregate joined
    back on a constant key, broadcast)."""
    m = pixels.agg(F.max(value).alias(out)).withColumn("_one", F.lit(1))
    return pixels.withColumn("_one", F.lit(1)).join(F.broadcast(m), "_one").drop("_one")


def pickup_pixel_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pickups per pixel of the 1000 x 1000 city grid."""
    return R.count_pixels(_pickups(spark, sf_dir), CITY_GRID)


def pickup_pixel_colours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pickup counts per pixel coloured red, scaled by the busiest pixel."""
    c = _with_max(pickup_pixel_counts(spark, sf_dir), "n", "max_n")
    return c.select("px", "py", "n", "max_n", R.colorize("n", "max_n", "red").alias("argb"))


def color_ramp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pickup pixels coloured from a base RGBA (yellow) with the green channel
    driven by weight, inverted, so busier pixels turn red."""
    c = _with_max(pickup_pixel_counts(spark, sf_dir), "n", "max_n")
    return c.select("px", "py", "n", R.color_ramp("n", "max_n", 255, 255, 0, 255, channel="green", invert=True).alias("argb"))


def render_pickup_image(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The coloured pickup pixels rendered as one 1000 x 1000 PNG."""
    return render_images(pickup_pixel_colours(spark, sf_dir), 1000, 1000)


def encode_image(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rendered pickup image as base64 text."""
    return render_pickup_image(spark, sf_dir).select(base64_text("png").alias("image_b64"))


def landmark_pixels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pixels of the city grid whose centre each landmark covers."""
    s = L.landmark_shapes(L.read_table(spark, sf_dir, "landmarks"))
    x0, y0 = L.CITY_BOX[0], L.CITY_BOX[1]
    return R.fill_pixels(s, "landmark_id", x0, y0, CITY_SPAN_X, CITY_SPAN_Y, 1000, 1000)


def pixel_overlay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half-transparent green landmarks over opaque red pickup density."""
    c = _with_max(pickup_pixel_counts(spark, sf_dir), "n", "max_n")
    red = F.round(F.lit(255.0) * F.col("n") / F.col("max_n"))
    back = c.select("px", "py", R.pack_argb(F.lit(255), red, F.lit(0), F.lit(0)).alias("argb"))
    front = landmark_pixels(spark, sf_dir).select("px", "py").distinct().select("px", "py", R.pack_argb(F.lit(128), F.lit(0), F.lit(255), F.lit(0)).alias("argb"))
    return R.overlay(back, front)


def tile_mosaic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pickup pixel counts cut into 4 x 4 tiles, then merged back."""
    tiles = R.to_tiles(pickup_pixel_counts(spark, sf_dir), 250, 250)
    return R.mosaic(tiles, 250, 250).select("px", "py", "n")


def places_scatter_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pixel of the US map holding a place, in one opaque colour."""
    p = L.place_points(L.read_table(spark, sf_dir, "places"))
    px = p.where(R.inside_grid("x", "y", US_GRID)).select(R.pixel_x("x", US_GRID).alias("px"), R.pixel_y("y", US_GRID).alias("py")).distinct()
    return px.select("px", "py", R.pack_argb(F.lit(255), F.lit(30), F.lit(60), F.lit(200)).alias("argb"))


def _out_dir(spark, name, out_dir):
    return out_dir or new_table_path(spark, name)


def swath_value_map(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land temperature map of swath points: per pixel the highest kelvin
    value, coloured on a blue-to-red ramp over the map's range; saved as PNG."""
    pts = swath_points(L.read_table(spark, sf_dir, "granules"), L.read_table(spark, sf_dir, "swath_rows"))
    pts = pts.where(F.col("lst").isNotNull() & (F.col("lst") != 0)).select("lon", "lat", (F.col("lst") * 0.02).alias("k"))
    pts = pts.where(R.inside_grid("lon", "lat", US_GRID))
    pix = pts.groupBy(R.pixel_x("lon", US_GRID).alias("px"), R.pixel_y("lat", US_GRID).alias("py")).agg(F.max("k").alias("value"))
    rng = pix.agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).withColumn("_one", F.lit(1))
    pix = pix.withColumn("_one", F.lit(1)).join(F.broadcast(rng), "_one")
    t = F.when(F.col("_hi") > F.col("_lo"), (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(F.lit(1.0))
    argb = R.pack_argb(F.lit(255), F.round(t * 255), F.lit(0), F.round((F.lit(1.0) - t) * 255))
    pix = pix.select("px", "py", "value", argb.alias("argb")).persist()
    img = render_images(pix, US_GRID.w, US_GRID.h).withColumn("_name", F.lit("swath_value_map.png"))
    write_files(img, _out_dir(spark, "swath_value_map", out_dir), "_name", "png").collect()
    return pix


def road_scatter_map(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Road corridor outlines on the US map, saved as PNG and as SVG."""
    outlines = stored(L.road_outlines(L.read_table(spark, sf_dir, "roads")).drop("edges"), "road_outlines")
    segs = outlines.select(F.explode(G.edges_of(F.col("parts"))).alias("e")).select("e.*")
    pix = R.outline_pixels(segs, US_GRID).select("px", "py", R.pack_argb(F.lit(255), F.lit(80), F.lit(80), F.lit(80)).alias("argb")).persist()
    folder = _out_dir(spark, "road_scatter_map", out_dir)
    img = render_images(pix, US_GRID.w, US_GRID.h).withColumn("_name", F.lit("road_scatter_map.png"))
    write_files(img, folder, "_name", "png").collect()
    elements = stored(road_svg_elements(outlines), "road_elements").withColumn("document", F.lit("road_scatter_map"))
    write_svg(elements, "road_id", {"road_scatter_map": (0, 0, US_GRID.w, US_GRID.h)}, folder)
    return pix


def _zip_fill_pixels(spark, sf_dir, grid: R.Grid, keep_key: bool = False) -> DataFrame:
    rects = L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes"))
    px = R.touched_pixels(rects, "zcta", grid)
    return px if keep_key else px.select("px", "py")


def zip_heat_map_pixels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zip rectangle density per US-map pixel, smoothed over radius 2."""
    counts = _zip_fill_pixels(spark, sf_dir, US_GRID).groupBy("px", "py").agg(F.count(F.lit(1)).alias("n"))
    heat = R.smooth(counts, 2, US_GRID.w, US_GRID.h, "n", "weight")
    heat = _with_max(heat, "weight", "_max")
    return heat.select("px", "py", "weight", R.colorize("weight", "_max", "red").alias("argb"))


def zip_heat_map(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Smoothed zip rectangle heat map, saved as PNG."""
    heat = zip_heat_map_pixels(spark, sf_dir).persist()
    img = render_images(heat, US_GRID.w, US_GRID.h).withColumn("_name", F.lit("zip_heat_map.png"))
    write_files(img, _out_dir(spark, "zip_heat_map", out_dir), "_name", "png").collect()
    return heat


def zip_choropleth(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zip rectangles filled by their pickup counts over their outlines, PNG."""
    from tessella.plans.joins import zip_pickup_counts

    fills = _zip_fill_pixels(spark, sf_dir, US_GRID, keep_key=True).join(zip_pickup_counts(spark, sf_dir), "zcta")
    fills = fills.groupBy("px", "py").agg(F.max("pickups").alias("n"))
    fills = _with_max(fills, "n", "_max").select("px", "py", R.colorize("n", "_max", "red").alias("argb"))
    rects = L.rectangle_shapes(L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes")))
    outline = R.outline_pixels(rects.select(F.explode("edges").alias("e")).select("e.*"), US_GRID)
    back = outline.select("px", "py", R.pack_argb(F.lit(255), F.lit(0), F.lit(0), F.lit(0)).alias("argb"))
    front = fills.select("px", "py", (F.col("argb").bitwiseAND(F.lit(0x00FFFFFF)).bitwiseOR(F.lit(200 << 24))).alias("argb"))
    out = R.overlay(back, front).persist()
    img = render_images(out, US_GRID.w, US_GRID.h).withColumn("_name", F.lit("zip_choropleth.png"))
    write_files(img, _out_dir(spark, "zip_choropleth", out_dir), "_name", "png").collect()
    return out


def heat_map_tiled_stitched(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The zip heat map rendered as 4 x 4 separately written tiles, then the
    tiles' pixels stitched back into one image."""
    tw, th = US_GRID.w // 4, US_GRID.h // 4
    heat = zip_heat_map_pixels(spark, sf_dir).persist()
    tiles = R.to_tiles(heat.select("px", "py", "argb"), tw, th)
    folder = _out_dir(spark, "heat_map_tiles", out_dir)
    imgs = render_images(tiles, tw, th, keys=["tile_x", "tile_y"], tiles=(4, 4)).withColumn("_name", tile_name("heat", "png"))
    write_files(imgs, folder, "_name", "png").collect()
    stitched = R.mosaic(tiles, tw, th)
    img = render_images(stitched, US_GRID.w, US_GRID.h)
    write_files(img.withColumn("_name", F.lit("heat_stitched.png")), folder, "_name", "png").collect()
    return img


def road_svg_elements(outlines: DataFrame) -> DataFrame:
    """Road corridor polygons as SVG path elements in US-map screen space."""
    g = US_GRID

    def sx(v):
        return F.format_number((v["x"] - g.xmin) / g.span_x * g.w, 2)

    def sy(v):
        return F.format_number(F.lit(g.h) - (v["y"] - g.ymin) / g.span_y * g.h, 2)

    pts = F.transform(G.vertices_of(F.col("parts")), lambda v: F.concat(F.regexp_replace(sx(v), ",", ""), F.lit(" "), F.regexp_replace(sy(v), ",", "")))
    d = F.concat(F.lit("M "), F.array_join(pts, " L "), F.lit(" Z"))
    el = F.concat(F.lit('<path id="road-'), F.col("road_id").cast("string"), F.lit('" d="'), d, F.lit('" fill="none" stroke="#505050" stroke-width="1"/>'))
    px0 = F.floor((F.col("xmin") - g.xmin) / g.span_x * g.w)
    px1 = F.floor((F.col("xmax") - g.xmin) / g.span_x * g.w)
    py0 = F.floor((F.col("ymin") - g.ymin) / g.span_y * g.h)
    py1 = F.floor((F.col("ymax") - g.ymin) / g.span_y * g.h)
    return outlines.select("road_id", el.alias("element"), px0.alias("px0"), px1.alias("px1"), py0.alias("py0"), py1.alias("py1"))


def _write_road_svg(spark, sf_dir, folder: str) -> tuple[DataFrame, DataFrame]:
    """Save the road map whole and as 4 x 4 tiles; returns the written files, and the elements with their tiles.

    An element that overlaps several tiles is drawn in each."""
    el = stored(road_svg_elements(L.road_outlines(L.read_table(spark, sf_dir, "roads"))), "road_elements")
    tw, th = US_GRID.w // 4, US_GRID.h // 4

    def tiles(low: str, high: str, side: int) -> F.Column:
        first, last = F.greatest(F.lit(0), F.floor(F.col(low) / side)), F.least(F.lit(3), F.floor(F.col(high) / side))
        return F.explode(F.when(first <= last, F.sequence(first, last)).cast("array<int>"))

    tiled = el.withColumn("tile_x", tiles("px0", "px1", tw)).withColumn("tile_y", tiles("py0", "py1", th))
    views = {f"roads-{x}-{y}": (x * tw, US_GRID.h - (y + 1) * th, tw, th) for x in range(4) for y in range(4)}
    named = tiled.withColumn("document", F.format_string("roads-%d-%d", "tile_x", "tile_y")).unionByName(el.withColumn("document", F.lit("roads")), True)
    files = write_svg(named, "road_id", views | {"roads": (0, 0, US_GRID.w, US_GRID.h)}, folder)
    return files, tiled.select("tile_x", "tile_y", "road_id", "element")


def vector_map_svg(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Road corridors as SVG elements, saved whole and as 4 x 4 tiles.

    Returns the element table with the tile each element is drawn in (an
    element overlapping several tiles appears in each)."""
    return _write_road_svg(spark, sf_dir, _out_dir(spark, "vector_map", out_dir))[1]


def write_png_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the pickup image whole and the zip heat map as 4 x 4 tiles with
    fixed file names; returns the written files."""
    folder = _out_dir(spark, "png_files", out_dir)
    whole = render_pickup_image(spark, sf_dir).withColumn("_name", F.lit("pickups.png"))
    a = write_files(whole, folder, "_name", "png")
    tw, th = US_GRID.w // 4, US_GRID.h // 4
    tiles = R.to_tiles(zip_heat_map_pixels(spark, sf_dir).select("px", "py", "argb"), tw, th)
    imgs = render_images(tiles, tw, th, keys=["tile_x", "tile_y"], tiles=(4, 4)).withColumn("_name", tile_name("zip-heat", "png"))
    b = write_files(imgs, folder, "_name", "png")
    return a.unionByName(b)


def write_svg_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the road vector map whole and one SVG document per tile, each in parts; returns the written files."""
    return _write_road_svg(spark, sf_dir, _out_dir(spark, "svg_files", out_dir))[0]


def colocation_map(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landmark outlines over a heat map of pickups, both in Web Mercator on
    the landmarks' projected extent, 1000 x 1000, saved as one PNG."""
    lm = L.landmark_shapes(L.read_table(spark, sf_dir, "landmarks")).withColumn("parts", crs.parts_to_mercator(F.col("parts")))
    lm = lm.withColumn("edges", G.edges_of(F.col("parts")))
    for k, v in G.bbox_cols(G.vertices_of(F.col("parts"))).items():
        lm = lm.withColumn(k, v)
    lm = lm.persist()
    e = lm.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    if e[0] is None or e[2] <= e[0] or e[3] <= e[1]:
        return spark.createDataFrame([], "width int, height int, png binary")
    grid = R.Grid(e[0], e[1], e[2], e[3], 1000, 1000)
    pk = _pickups(spark, sf_dir).where(L.in_box("x", "y", L.CITY_BOX)).select(crs.mercator_x("x").alias("x"), crs.mercator_y("y").alias("y"))
    counts = R.count_pixels(pk, grid)
    heat = _with_max(R.smooth(counts, 1, 1000, 1000, "n", "weight"), "weight", "_max")
    back = heat.select("px", "py", R.colorize("weight", "_max", "red").alias("argb"))
    outline = R.outline_pixels(lm.select(F.explode("edges").alias("e")).select("e.*"), grid)
    front = outline.select("px", "py", R.pack_argb(F.lit(255), F.lit(0), F.lit(0), F.lit(255)).alias("argb"))
    img = render_images(R.overlay(back, front), 1000, 1000).persist()
    write_files(img.withColumn("_name", F.lit("colocation_map.png")), _out_dir(spark, "colocation_map", out_dir), "_name", "png").collect()
    return img



# Reference SQL (DuckDB) for the pixel tables.
PICKUP_PIXEL_COUNTS_SQL = r"""
WITH p AS (
  SELECT CAST(trim(pickup_lon) AS DOUBLE) AS x, CAST(trim(pickup_lat) AS DOUBLE) AS y
  FROM trips
  WHERE regexp_full_match(trim(pickup_lon), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(pickup_lat), '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT CAST(least(999, floor((x + 74.26) / 0.56 * 1000)) AS INTEGER) AS px,
       CAST(least(999, floor((y - 40.49) / 0.43 * 1000)) AS INTEGER) AS py, count(*) AS n
FROM p WHERE x BETWEEN -74.26 AND -73.70 AND y BETWEEN 40.49 AND 40.92
GROUP BY 1, 2
"""

PICKUP_PIXEL_COLOURS_SQL = "WITH c AS (" + PICKUP_PIXEL_COUNTS_SQL + """),
m AS (SELECT max(n) AS max_n FROM c)
SELECT px, py, n, max_n, (255::BIGINT << 24) + (CAST(ceil(255.0 * n / max_n) AS BIGINT) << 16) AS argb FROM c, m
"""

PLACES_SCATTER_MAP_SQL = """
SELECT DISTINCT CAST(least(999, floor((lon + 126.790180) / 62.159254 * 1000)) AS INTEGER) AS px,
       CAST(least(599, floor((lat - 24.863836) / 25.136164 * 600)) AS INTEGER) AS py,
       ((255::BIGINT << 24) + (30 << 16) + (60 << 8) + 200) AS argb
FROM places WHERE lon BETWEEN -126.790180 AND -64.630926 AND lat BETWEEN 24.863836 AND 50
"""


# Zoom levels of the web map, each twice as wide as the one before; tiles are 256 pixels wide.
WEB_ZOOMS = range(9, 16)
TILE_BITS = 8


def web_tile_pyramid(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zoomable web map of taxi pickups: one PNG per tile with pickups, and the index of all tiles.

    Pickups are counted once, per pixel of the closest zoom; every farther
    zoom adds up the pixels that fall together there.
    """
    closest = WEB_ZOOMS[-1]
    p = _pickups(spark, sf_dir).where(L.in_box("x", "y", L.CITY_BOX))
    side = float(1 << (TILE_BITS + closest))
    gx = F.floor((F.col("x") + 180) / 360 * side)
    gy = F.floor((1 - F.log(F.tan(F.lit(math.pi / 4) + F.col("y") * math.pi / 360)) / math.pi) / 2 * side)
    close = stored(p.groupBy(gx.alias("gx"), gy.alias("gy")).agg(F.count("*").alias("n")), "web_pixels")
    zoomed = close.withColumn("zoom", F.explode(F.array(*map(F.lit, WEB_ZOOMS))))
    at = [F.expr(f"shiftright({g}, {closest} - zoom)").alias(g) for g in ("gx", "gy")]
    tile = [F.shiftright(g, TILE_BITS).cast("int").alias(f"tile_{g[1]}") for g in ("gx", "gy")]
    place = [F.col(g).bitwiseAND((1 << TILE_BITS) - 1).cast("int").alias(f"p{g[1]}") for g in ("gx", "gy")]
    pixels = stored(zoomed.groupBy("zoom", *at).agg(F.sum("n").alias("n")).select("zoom", *tile, *place, "n"), "web_zooms")

    key = ["zoom", "tile_x", "tile_y"]
    index = pixels.groupBy(*key).agg(F.sum("n").alias("pickups"), F.count("*").cast("int").alias("filled_pixels"), F.max("n").alias("busiest_pixel"))
    heat = F.least(F.floor(F.log2("n") * 24), F.lit(200)).cast("int")
    south_up = ((1 << TILE_BITS) - 1 - F.col("py")).alias("py")  # images count rows from below
    coloured = pixels.select(*key, "px", south_up, R.pack_argb(F.lit(255), 55 + heat, F.lit(40), 200 - heat).alias("argb"))
    images = render_images(coloured, 1 << TILE_BITS, 1 << TILE_BITS, key)
    name = F.format_string("tile-%d-%d-%d.png", *key)
    stored(write_files(images, _out_dir(spark, "web_tiles", out_dir), name, "png"), "web_tile_files")
    return index
