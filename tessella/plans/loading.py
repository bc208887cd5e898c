"""Loading jobs: raw tables to typed layers, with quarantine of bad rows.

Each public function takes ``(spark, sf_dir)``, where ``sf_dir`` holds the
raw Parquet tables, and returns a DataFrame. Jobs that the pipeline stores
(layers, quarantines) write below the session's checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tessella.functions import crs
from tessella.functions import geometry as G
from tessella.functions.text import DECIMAL_PATTERN, coordinate_run, decimal_or_null, run_to_vertices, utc_date
from tessella.session import new_table_path
from tessella.sources import layers as L
from tessella.sources.custom import map_points, map_records, swap_axes
from tessella.sources.swath import swath_points
from tessella.sources.wkb import wkb_polygon


def _store(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None, path: str | None = None) -> str:
    path = path or new_table_path(spark, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def pickup_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Point layer from the trip feed's pickup text columns."""
    return L.pickups(L.read_table(spark, sf_dir, "trips"))


def trip_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Planar distance in degrees between each trip's pickup and dropoff."""
    t = L.read_table(spark, sf_dir, "trips")
    x1, y1 = decimal_or_null("pickup_lon"), decimal_or_null("pickup_lat")
    x2, y2 = decimal_or_null("dropoff_lon"), decimal_or_null("dropoff_lat")
    d = t.select("trip_id", x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2")).na.drop(subset=["x1", "y1", "x2", "y2"])
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    return d.select("trip_id", F.sqrt(dx * dx + dy * dy).alias("distance"))


def pickups_swapped_axes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A per-geometry function (the axis swap) applied to every pickup."""
    p = L.pickups(L.read_table(spark, sf_dir, "trips"), "medallion", "pickup_at")
    return map_points(p, swap_axes).select("trip_id", "medallion", "pickup_at", "x", "y")


def zip_envelope_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each zip box as a closed five-vertex rectangle ring."""
    z = L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes"), distinct=False)
    return z.select("zcta", G.rectangle_ring("xmin", "ymin", "xmax", "ymax").alias("ring"))


def zip_rectangles_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised zip rectangles with width, height and area."""
    z = L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes"))
    w, h = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    return z.select("zcta", "xmin", "ymin", "xmax", "ymax", w.alias("width"), h.alias("height"), (w * h).alias("area"))


def place_circles(spark: SparkSession, sf_dir: str, radius: float = 0.1) -> DataFrame:
    """Each place as a search circle with its grown bounding box."""
    p = L.place_points(L.read_table(spark, sf_dir, "places"))
    r = F.lit(float(radius))
    return p.select(
        "place_id",
        F.col("x").alias("cx"),
        F.col("y").alias("cy"),
        r.alias("radius"),
        (F.col("x") - r).alias("xmin"),
        (F.col("y") - r).alias("ymin"),
        (F.col("x") + r).alias("xmax"),
        (F.col("y") + r).alias("ymax"),
    )


def landmark_layer(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """(loaded landmarks with shape measures, quarantine with reasons)."""
    lm = L.read_table(spark, sf_dir, "landmarks")
    df = G.with_polygon_wkt(lm, "geom_wkt")
    bad = df.where(F.col("error").isNotNull()).select("landmark_id", F.col("error").alias("reason"))
    good = G.with_shape_measures(df.where(F.col("error").isNull()))
    return good, bad


def landmarks_wkt_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landmark WKT polygons with shape measures; bad geometry quarantined."""
    good, bad = landmark_layer(spark, sf_dir)
    _store(spark, bad, "landmark_quarantine")
    return good.select(
        "landmark_id", "fullname", "mtfcc", "kind", "part_count", "ring_count", "vertex_count", "area", "xmin", "ymin", "xmax", "ymax"
    )


def county_wkt_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County layer from the WKT column and the 17 text fields, as stored."""
    c = L.read_table(spark, sf_dir, "counties")
    df = G.with_polygon_wkt(c, "wkt")
    bad = df.where(F.col("error").isNotNull()).select("geoid", F.col("error").alias("reason"))
    good = G.with_shape_measures(df.where(F.col("error").isNull()))
    _store(spark, bad, "county_wkt_quarantine")
    cols = ["geoid", "statefp", "countyfp", "name", "namelsad", "intptlon", "vertex_count", "ring_count", "xmin", "ymin", "xmax", "ymax", "area"]
    path = _store(spark, good.select(*cols, "countyns", "lsad", "classfp", "mtfcc", "csafp", "cbsafp", "metdivfp", "funcstat", "aland", "awater", "intptlat", "kind", "parts"), "county_layer")
    return spark.read.parquet(path).select(*cols)


def county_wkb_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County layer from hex WKB of either byte order; bad bytes quarantined."""
    c = L.read_table(spark, sf_dir, "counties").select("geoid", "wkb")
    df = c.withColumn("_g", wkb_polygon("wkb")).select("geoid", "_g.kind", "_g.parts", "_g.error")
    bad = df.where(F.col("error").isNotNull()).select("geoid", F.col("error").alias("reason"))
    _store(spark, bad, "county_wkb_quarantine")
    good = G.with_shape_measures(df.where(F.col("error").isNull()))
    return good.select("geoid", "vertex_count", "ring_count", "xmin", "ymin", "xmax", "ymax", "area")


def _run_quarantine(roads: DataFrame, col: str, min_tokens: int, closed: bool) -> tuple[DataFrame, DataFrame]:
    r = roads.dropDuplicates(["road_id"]).withColumn("_t", coordinate_run(col))
    t = F.col("_t")
    reason = (
        F.when(F.col(col).isNull(), F.lit("null"))
        .when(~F.forall(t, lambda v: v.rlike(DECIMAL_PATTERN)), F.lit("non-numeric token"))
        .when(F.size(t) % 2 != 0, F.lit("odd token count"))
        .when(F.size(t) < min_tokens, F.lit("too few vertices"))
    )
    r = r.withColumn("reason", reason)
    if closed:
        v = run_to_vertices(t)
        r = r.withColumn(
            "reason",
            F.when(F.col("reason").isNull() & ((v[0]["x"] != F.element_at(v, -1)["x"]) | (v[0]["y"] != F.element_at(v, -1)["y"])), F.lit("open ring")).otherwise(F.col("reason")),
        )
    bad = r.where(F.col("reason").isNotNull()).select("road_id", "reason")
    good = r.where(F.col("reason").isNull()).withColumn("vertices", run_to_vertices(t)).drop("_t", "reason")
    return good, bad


def roads_line_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Road paths as line strings with vertex count, length and extent."""
    good, bad = _run_quarantine(L.read_table(spark, sf_dir, "roads"), "path", 4, closed=False)
    _store(spark, bad, "road_line_quarantine")
    v = F.col("vertices")
    b = G.bbox_cols(v)
    return good.select(
        "road_id", "linearid", F.size(v).alias("vertex_count"), G.line_length(v).alias("length"), b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax")
    )


def roads_outline_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Road outlines as closed rings with vertex count, area and extent."""
    good, bad = _run_quarantine(L.read_table(spark, sf_dir, "roads"), "outline", 8, closed=True)
    _store(spark, bad, "road_outline_quarantine")
    v = F.col("vertices")
    b = G.bbox_cols(v)
    return good.select(
        "road_id", F.size(v).alias("vertex_count"), (F.abs(G.ring_twice_area(v)) / 2.0).alias("area"), b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax")
    )


def _clean_pair(lon: str, lat: str) -> tuple[F.Column, F.Column, F.Column]:
    x, y = decimal_or_null(lon), decimal_or_null(lat)
    ok = x.isNotNull() & y.isNotNull() & (x >= -180) & (x <= 180) & (y >= -90) & (y <= 90) & ~((x == 0) & (y == 0))
    return x, y, ok


# Tasks that share the rows of one pickup date when the clean table is written.
INGEST_DATE_SPREAD = 8

TRIP_COLUMNS = [
    "trip_id", "medallion", "vendor", "pickup_at", "dropoff_at", "passengers",
    "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "fare", "received_at",
]


def trips_ingest(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean trip point table by pickup date, rejected rows in quarantine.

    Both tables are written with overwrite under ``out_dir``, so a rerun after
    a stop leaves the same tables and never a row twice.
    """
    out_dir = out_dir or new_table_path(spark, "trips_ingest")
    t = L.read_table(spark, sf_dir, "trips")
    px, py, pok = _clean_pair("pickup_lon", "pickup_lat")
    dx, dy, dok = _clean_pair("dropoff_lon", "dropoff_lat")
    t = t.withColumn("_ok", pok)
    reason = F.when(decimal_or_null("pickup_lon").isNull() | decimal_or_null("pickup_lat").isNull(), F.lit("unreadable pickup")).otherwise(F.lit("pickup out of range"))
    bad = t.where(~F.col("_ok")).select("trip_id", "received_at", reason.alias("reason"))
    good = t.where(F.col("_ok")).select(
        "trip_id", "medallion", F.upper(F.trim("vendor")).alias("vendor"), "pickup_at", "dropoff_at", "passengers",
        px.alias("pickup_x"), py.alias("pickup_y"), F.when(dok, dx).alias("dropoff_x"), F.when(dok, dy).alias("dropoff_y"),
        "fare", "received_at", utc_date("pickup_at").alias("pickup_date"),
    )
    _store(spark, bad, "quarantine", path=f"{out_dir}/quarantine")
    # Each date is written by a few tasks (few files per date folder), and a
    # salt on trip_id spreads a busy date over several of them.
    salted = good.repartition(F.col("pickup_date"), F.pmod(F.xxhash64("trip_id"), F.lit(INGEST_DATE_SPREAD)))
    _store(spark, salted, "clean", partition_by=["pickup_date"], path=f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean").select(*TRIP_COLUMNS)


def landmark_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each landmark replaced by its area centroid, attributes kept."""
    s = L.landmark_shapes(L.read_table(spark, sf_dir, "landmarks"), "fullname", "mtfcc", "aland")
    return G.with_centroid(s).select("landmark_id", "fullname", "mtfcc", "aland", "cx", "cy")


def _projected(df: DataFrame, key: str, fn, srid: int) -> DataFrame:
    df = df.withColumn("parts", fn(F.col("parts")))
    b = G.bbox_cols(G.vertices_of(F.col("parts")))
    return df.select(
        key, F.lit(srid).alias("srid"), b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax"), G.polygon_area(F.col("parts")).alias("area_m2")
    )


def landmarks_mercator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landmarks reprojected to Web Mercator with extent and area."""
    s = L.landmark_shapes(L.read_table(spark, sf_dir, "landmarks"))
    return _projected(s, "landmark_id", crs.parts_to_mercator, 3857)


def counties_albers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counties reprojected to BC Albers equal-area metres."""
    s = L.county_shapes(L.read_table(spark, sf_dir, "counties"))
    return _projected(s, "geoid", crs.parts_to_albers, 3005)


def landmarks_wkt_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landmarks written back as canonical WKT text plus attributes."""
    lm = L.read_table(spark, sf_dir, "landmarks")
    df = G.with_polygon_wkt(lm, "geom_wkt").where(F.col("error").isNull())
    return df.select("landmark_id", G.polygon_wkt(F.col("kind"), F.col("parts")).alias("wkt"), "fullname", "mtfcc", "statefp", "ansicode")


def county_preview(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """First n counties by geoid with readable (cut) geometry text."""
    c = L.read_table(spark, sf_dir, "counties").select("geoid", "name", "namelsad", F.substring("wkt", 1, 200).alias("wkt"))
    top = c.orderBy("geoid").limit(n)
    from pyspark.sql.window import Window

    return top.select(F.row_number().over(Window.orderBy("geoid")).cast("int").alias("rank"), "geoid", "name", "namelsad", "wkt")


ROAD_VERTEX_SCHEMA = StructType(
    [
        StructField("road_id", LongType()),
        StructField("vertex_index", IntegerType()),
        StructField("mtfcc", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
    ]
)


def road_vertex_mapper(rec: dict):
    """Record mapper: one road text record to one point feature per vertex."""
    path = rec.get("path")
    if path is None:
        return []
    toks = [t.strip() for t in path.split(",")]
    if len(toks) % 2 or not all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) for t in toks):
        return []
    return [
        {"road_id": rec["road_id"], "vertex_index": k, "mtfcc": rec["mtfcc"], "x": float(toks[2 * k]), "y": float(toks[2 * k + 1])}
        for k in range(len(toks) // 2)
    ]


def road_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roads loaded through a caller-supplied mapper: one point per vertex."""
    r = L.read_table(spark, sf_dir, "roads").dropDuplicates(["road_id"]).select("road_id", "mtfcc", "path")
    return map_records(r, road_vertex_mapper, ROAD_VERTEX_SCHEMA)


def swath_to_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listed satellite granules expanded to one point per location cell."""
    pts = swath_points(L.read_table(spark, sf_dir, "granules"), L.read_table(spark, sf_dir, "swath_rows"))
    path = _store(spark, pts, "swath_points")
    return spark.read.parquet(path)


def lst_daily_grid(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Land temperature of all granules in cells of an eighth of a degree, by day and by night, as a table kept by day.

    A run on an existing ``table`` replaces only the days that its granules
    fall on. A granule listed several times counts once, with its earliest time.
    """
    listed = L.read_table(spark, sf_dir, "granules")
    taken = listed.groupBy(F.lower(F.trim("granule")).alias("name")).agg(F.min(F.struct("acquired_at", "listed_at", "day_night")).alias("first"))
    taken = taken.select("name", utc_date("first.acquired_at").alias("day"), "first.day_night")
    points = swath_points(listed, L.read_table(spark, sf_dir, "swath_rows"), ["LST"]).withColumn("name", F.lower(F.trim("granule"))).join(taken, "name")
    cell = [F.floor(8 * F.col(c)).cast("int").alias(g) for c, g in (("lon", "gx"), ("lat", "gy"))]
    kelvin = F.when(F.col("lst") != 0, 0.02 * F.col("lst"))
    grid = points.groupBy("day", "day_night", *cell).agg(F.count("*").alias("points"), F.count(kelvin).alias("observations"), F.avg(kelvin).alias("mean_lst_k"))
    table = table or new_table_path(spark, "lst_daily")
    grid.repartition("day").write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
    return spark.read.schema(grid.schema).parquet(table).select(*grid.columns)


def landmark_geojson_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landmarks written as GeoJSON feature lines, then read back as a layer."""
    from tessella.sources.geojson import read_features, write_features

    lm = L.read_table(spark, sf_dir, "landmarks")
    layer = G.with_polygon_wkt(lm, "geom_wkt").where(F.col("error").isNull())
    path = new_table_path(spark, "landmarks_geojson")
    write_features(layer, path, ["landmark_id", "fullname", "mtfcc"])
    back = read_features(spark, path, "landmark_id BIGINT, fullname STRING, mtfcc STRING")
    v = G.vertices_of(F.col("parts"))
    b = G.bbox_cols(v)
    return back.select(
        "landmark_id", "fullname", "mtfcc", "kind", G.vertex_count(F.col("parts")).alias("vertex_count"),
        b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax"),
    )


# Reference SQL (DuckDB, tables as views by name) for the jobs above whose
# result plain SQL can state. Tests compare the jobs with these.
PICKUP_TEXT_SQL = r"""
WITH p AS (
  SELECT trip_id, CAST(trim(pickup_lon) AS DOUBLE) AS x, CAST(trim(pickup_lat) AS DOUBLE) AS y
  FROM trips
  WHERE regexp_full_match(trim(pickup_lon), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(pickup_lat), '[+-]?[0-9]+(\.[0-9]+)?')
)
"""

PICKUP_POINTS_SQL = PICKUP_TEXT_SQL + "SELECT trip_id, x, y FROM p"

TRIP_DISTANCE_SQL = r"""
WITH t AS (
  SELECT trip_id,
         CAST(trim(pickup_lon) AS DOUBLE) AS x1, CAST(trim(pickup_lat) AS DOUBLE) AS y1,
         CAST(trim(dropoff_lon) AS DOUBLE) AS x2, CAST(trim(dropoff_lat) AS DOUBLE) AS y2
  FROM trips
  WHERE regexp_full_match(trim(pickup_lon), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(pickup_lat), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(dropoff_lon), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(dropoff_lat), '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT trip_id, sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS distance FROM t
"""

PLACE_CIRCLES_SQL = """
SELECT place_id, lon AS cx, lat AS cy, 0.1 AS radius,
       lon - 0.1 AS xmin, lat - 0.1 AS ymin, lon + 0.1 AS xmax, lat + 0.1 AS ymax
FROM places WHERE lon IS NOT NULL AND lat IS NOT NULL
"""

ZIP_RECTANGLES_SQL = """
WITH z AS (SELECT DISTINCT zcta, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
           FROM zip_boxes WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL)
SELECT zcta, xmin, ymin, xmax, ymax, xmax - xmin AS width, ymax - ymin AS height, (xmax - xmin) * (ymax - ymin) AS area FROM z
"""

COUNTY_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY geoid) AS INTEGER) AS rank, geoid, name, namelsad, substr(wkt, 1, 200) AS wkt
FROM counties ORDER BY geoid LIMIT 20
"""


# Attribute columns of the landmark shapefile: (name, dBase type, width).
LANDMARK_SHAPEFILE_FIELDS = [
    ("landmark_id", "N", 18),
    ("statefp", "C", 2),
    ("ansicode", "C", 8),
    ("areaid", "C", 22),
    ("fullname", "C", 254),
    ("mtfcc", "C", 5),
    ("aland", "N", 18),
    ("awater", "N", 18),
    ("intptlat", "C", 11),
    ("intptlon", "C", 12),
]


def landmark_shapefile_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landmarks written as shapefile sets (geometry, index, attributes,
    charset and CRS sidecars), then read back as a layer with measures."""
    from pyspark.sql.types import StructType

    from tessella.sources.shapefile import read_shapefiles, write_shapefiles

    lm = L.read_table(spark, sf_dir, "landmarks")
    layer = G.with_polygon_wkt(lm, "geom_wkt").where(F.col("error").isNull())
    folder = new_table_path(spark, "landmark_shapefiles")
    write_shapefiles(layer, folder, LANDMARK_SHAPEFILE_FIELDS).collect()
    attrs = StructType.fromDDL(
        "landmark_id BIGINT, statefp STRING, ansicode STRING, areaid STRING, fullname STRING, mtfcc STRING, "
        "aland BIGINT, awater BIGINT, intptlat STRING, intptlon STRING"
    )
    back = read_shapefiles(spark, folder, attrs)
    back = back.withColumn("kind", F.when(F.size("parts") > 1, F.lit("MULTIPOLYGON")).otherwise(F.lit("POLYGON")))
    return G.with_shape_measures(back).select(
        "landmark_id", "fullname", "mtfcc", "statefp", "ansicode", "aland", "kind", "part_count", "ring_count", "vertex_count", "area",
        "xmin", "ymin", "xmax", "ymax",
    )
