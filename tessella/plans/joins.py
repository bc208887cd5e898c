"""Spatial join jobs: containment, counts, groups, distance and shape joins.

Every job takes ``(spark, sf_dir)`` and returns a DataFrame. Joins run
through ``tessella.operators.join`` (cell equi-joins plus exact tests). Count
jobs collapse repeated coordinates first, so the hot spots of the trip feed
(a tenth of all pickups share one taxi-stand coordinate) are tested once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import geometry as G
from tessella.functions import predicates as P
from tessella.operators import join as J
from tessella.operators.covers import covering_shapes
from tessella.operators.groups import sorted_lists
from tessella.session import stored
from tessella.sources import layers as L
from tessella.sources.swath import swath_points
from tessella.streaming.merge import latest_version

# The airport landmark whose polygon has a hole (the taxi stand lies inside).
AIRPORT_LANDMARK_ID = 1104471100001
# Landmark feature class of hospitals.
HOSPITAL_MTFCC = "K1231"
# Cell sizes in degrees: city landmarks and zip boxes, US counties.
CITY_CELL = 0.01
COUNTY_CELL = 1.0
# Trips that a task takes at once when it looks for the landmarks at their ends.
TRIPS_A_SHARE = 100_000


def _trips(spark, sf_dir):
    return L.read_table(spark, sf_dir, "trips")


def _landmarks(spark, sf_dir, *keep):
    return L.landmark_shapes(L.read_table(spark, sf_dir, "landmarks"), *keep)


# What a join of points and shapes needs of a landmark; other columns would cost it a second join.
OUTLINE = ["landmark_id", "xmin", "ymin", "xmax", "ymax", "edges"]


def airport_pickups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pickups strictly inside the airport polygon (outside its hole)."""
    shapes = _landmarks(spark, sf_dir).where(F.col("landmark_id") == AIRPORT_LANDMARK_ID).select(*OUTLINE)
    pairs = J.join_points_to_shapes(L.pickups(_trips(spark, sf_dir)), shapes, "landmark_id", predicate="contains")
    return pairs.select("trip_id", "x", "y")


def hospital_pickup_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hospital landmarks paired with the pickups strictly inside them."""
    shapes = L.landmark_shapes(L.read_table(spark, sf_dir, "landmarks").where(F.col("mtfcc") == HOSPITAL_MTFCC)).select(*OUTLINE)
    pairs = J.join_points_to_shapes(L.pickups(_trips(spark, sf_dir)), shapes, "landmark_id", predicate="contains")
    return pairs.select("landmark_id", "trip_id")


def landmark_pickup_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pickups covered by each landmark, zeros kept."""
    return J.count_points_in_shapes(
        L.pickups(_trips(spark, sf_dir)), _landmarks(spark, sf_dir), "landmark_id", keep_empty=True, out="pickups"
    )


def landmark_trip_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flat (landmark_id, trip_id) pairs of covered pickups: the scalable form
    of the grouped result."""
    pairs = J.join_points_to_shapes(L.pickups(_trips(spark, sf_dir)), _landmarks(spark, sf_dir).select(*OUTLINE), "landmark_id")
    return pairs.select("landmark_id", "trip_id")


def landmark_trip_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each landmark, the ascending list of trips picked up within it.

    The list of the busiest landmark holds a tenth of all trips, so lists are
    sorted in range-partitioned chunks and concatenated (``sorted_lists``);
    the flat pairs of ``landmark_trip_pairs`` avoid the one large row.
    """
    return sorted_lists(landmark_trip_pairs(spark, sf_dir), "landmark_id", "trip_id", "trip_ids")


def zip_pickup_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pickups covered by each zip rectangle (edges included)."""
    rects = L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes"))
    pts = L.pickups(_trips(spark, sf_dir)).groupBy("x", "y").agg(F.count(F.lit(1)).alias("_w"))
    pairs = J.join_points_to_boxes(pts, rects, cell_size=CITY_CELL)
    return pairs.groupBy("zcta").agg(F.sum("_w").alias("pickups"))


# Query window (xmin, ymin, xmax, ymax) of the rectangle-to-pickup join.
ENVELOPE_JOIN_WINDOW = (-74.02, 40.70, -73.90, 40.82)


def envelope_point_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zip rectangles inside a window, paired with pickups strictly inside."""
    wx0, wy0, wx1, wy1 = ENVELOPE_JOIN_WINDOW
    rects = L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes"), distinct=False)
    rects = rects.where((F.col("xmin") >= wx0) & (F.col("xmax") <= wx1) & (F.col("ymin") >= wy0) & (F.col("ymax") <= wy1))
    pairs = J.join_points_to_boxes(L.pickups(_trips(spark, sf_dir)), rects, strict=True, cell_size=CITY_CELL)
    return pairs.select("zcta", "trip_id", F.col("x").alias("pickup_x"), F.col("y").alias("pickup_y"))


def county_place_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places per county and category, points on shared edges counted for
    every county they touch."""
    counties = L.county_shapes(L.read_table(spark, sf_dir, "counties"))
    pts = L.place_points(L.read_table(spark, sf_dir, "places"), "category")
    pts = pts.groupBy("x", "y", "category").agg(F.count(F.lit(1)).alias("_w"))
    pairs = J.join_points_to_shapes(pts, counties.select("geoid", "xmin", "ymin", "xmax", "ymax", "edges"), "geoid", cell_size=COUNTY_CELL)
    return pairs.groupBy("geoid", "category").agg(F.sum("_w").alias("places"))


def zip_place_match_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of the rectangle-covers-place join with repeated geometries kept
    (all rows) and collapsed (equal boxes and equal coordinates once)."""
    rects = L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes"), distinct=False)
    rects = rects.groupBy("xmin", "ymin", "xmax", "ymax").agg(F.count(F.lit(1)).alias("_rw"))
    pts = L.place_points(L.read_table(spark, sf_dir, "places")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("_pw"))
    pairs = J.join_points_to_boxes(pts, rects, cell_size=CITY_CELL)
    return pairs.agg(
        F.coalesce(F.sum(F.col("_rw") * F.col("_pw")), F.lit(0)).cast("long").alias("pairs_all"),
        F.count(F.lit(1)).cast("long").alias("pairs_distinct"),
    )


def road_outline_place_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each road corridor polygon, the sorted ids of places it covers."""
    outlines = L.road_outlines(L.read_table(spark, sf_dir, "roads"))
    pts = L.place_points(L.read_table(spark, sf_dir, "places"))
    pairs = J.join_points_to_shapes(pts, outlines.select("road_id", "xmin", "ymin", "xmax", "ymax", "edges"), "road_id")
    return sorted_lists(pairs.select("road_id", "place_id"), "road_id", "place_id", "place_ids")


def road_segments(lines: DataFrame, key: str = "road_id") -> DataFrame:
    """One row per segment of each line with the segment's box."""
    seg = lines.select(key, F.explode(G.line_edges(F.col("vertices"))).alias("s")).select(key, "s.*")
    return seg.select(
        key, "x1", "y1", "x2", "y2",
        F.least("x1", "x2").alias("l_xmin"), F.least("y1", "y2").alias("l_ymin"),
        F.greatest("x1", "x2").alias("l_xmax"), F.greatest("y1", "y2").alias("l_ymax"),
    )


def road_county_intersections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(road, county) pairs where the road line touches or crosses the county.

    Roads are cut into segments and counties into strips (``shape_strips``);
    each (segment, strip) pair whose boxes meet tests the segment's endpoints
    that fall in the strip's band and the segment against that band's edges.
    """
    segs = road_segments(L.road_lines(L.read_table(spark, sf_dir, "roads")))
    counties = L.county_shapes(L.read_table(spark, sf_dir, "counties")).select("geoid", "xmin", "ymin", "xmax", "ymax", "edges")
    strips = J.shape_strips(counties, "geoid").select(
        "geoid", "_k", "_last", "_y0", "_y1", "edges",
        F.col("xmin").alias("r_xmin"), F.col("_y0").alias("r_ymin"), F.col("xmax").alias("r_xmax"), F.col("_y1").alias("r_ymax"),
    )
    cand = J.box_pairs(segs, stored(strips, "county_strips"), COUNTY_CELL)
    hit = (
        (J.in_strip(F.col("y1")) & P.polygon_covers_point("x1", "y1", "edges"))
        | (J.in_strip(F.col("y2")) & P.polygon_covers_point("x2", "y2", "edges"))
        | P.segment_crosses_edges("x1", "y1", "x2", "y2", "edges")
    )
    # A road has many segments, so the (road, county) pair set is made distinct.
    return cand.where(hit).select("road_id", "geoid").distinct()


def zip_landmark_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zip rectangles and landmark polygons sharing any point, with both
    sides' columns."""
    rects = L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes")).select(
        "zcta", F.col("xmin").alias("l_xmin"), F.col("ymin").alias("l_ymin"), F.col("xmax").alias("l_xmax"), F.col("ymax").alias("l_ymax")
    )
    lms = _landmarks(spark, sf_dir, "fullname", "mtfcc").select(
        "landmark_id", "fullname", "mtfcc", "parts", "edges",
        F.col("xmin").alias("r_xmin"), F.col("ymin").alias("r_ymin"), F.col("xmax").alias("r_xmax"), F.col("ymax").alias("r_ymax"),
    )
    cand = J.box_pairs(rects, stored(lms, "landmark_shapes"), CITY_CELL)
    x0, y0, x1, y1 = (F.col(c) for c in ("l_xmin", "l_ymin", "l_xmax", "l_ymax"))
    vertex_in = F.exists(G.vertices_of(F.col("parts")), lambda v: (v["x"] >= x0) & (v["x"] <= x1) & (v["y"] >= y0) & (v["y"] <= y1))
    corner_in = (
        P.polygon_covers_point(x0, y0, "edges") | P.polygon_covers_point(x0, y1, "edges")
        | P.polygon_covers_point(x1, y0, "edges") | P.polygon_covers_point(x1, y1, "edges")
    )
    crossing = (
        P.segment_crosses_edges(x0, y0, x0, y1, "edges") | P.segment_crosses_edges(x0, y1, x1, y1, "edges")
        | P.segment_crosses_edges(x1, y1, x1, y0, "edges") | P.segment_crosses_edges(x1, y0, x0, y0, "edges")
    )
    return cand.where(vertex_in | corner_in | crossing).select(
        "zcta", F.col("l_xmin").alias("zip_xmin"), F.col("l_ymin").alias("zip_ymin"), F.col("l_xmax").alias("zip_xmax"), F.col("l_ymax").alias("zip_ymax"),
        "landmark_id", "fullname", "mtfcc",
    )


def trip_landmark_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trip counts between the landmark covering each pickup and the one
    covering its dropoff."""
    from tessella.functions.text import decimal_or_null

    coordinates = ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]
    t = latest_version(_trips(spark, sf_dir).select("trip_id", "received_at", *coordinates)).select(
        "trip_id",
        decimal_or_null("pickup_lon").alias("px"), decimal_or_null("pickup_lat").alias("py"),
        decimal_or_null("dropoff_lon").alias("dx"), decimal_or_null("dropoff_lat").alias("dy"),
    ).na.drop()
    lm = stored(_landmarks(spark, sf_dir).select(*OUTLINE), "landmark_outlines")
    # Trips keep a list of landmarks at either end; the pairs are made only to be counted.
    shares = _trips(spark, sf_dir).count() // TRIPS_A_SHARE + 8
    t = covering_shapes(t, lm, "landmark_id", "px", "py", "origins", shares).drop("px", "py")
    t = covering_shapes(t, lm, "landmark_id", "dx", "dy", "destinations", shares)
    pairs = t.select(F.explode("origins").alias("origin_landmark_id"), "destinations").select("origin_landmark_id", F.explode("destinations").alias("destination_landmark_id"))
    return pairs.groupBy("origin_landmark_id", "destination_landmark_id").agg(F.count(F.lit(1)).alias("trips"))


def landmark_centroid_points(spark: SparkSession, sf_dir: str, *keep: str) -> DataFrame:
    lm = _landmarks(spark, sf_dir, *keep)
    return G.with_centroid(lm).select("landmark_id", *keep, "cx", "cy")


def landmark_trip_distance_pairs(spark: SparkSession, sf_dir: str, radius: float = 0.001) -> DataFrame:
    """Landmark centroids and pickups within a radius, with their distance."""
    cents = landmark_centroid_points(spark, sf_dir)
    pairs = J.distance_join(cents, L.pickups(_trips(spark, sf_dir)), radius)
    return pairs.select("landmark_id", "trip_id", "distance")


def place_distance_self_join(spark: SparkSession, sf_dir: str, d: float = 0.001) -> DataFrame:
    """Ordered pairs of place rows closer than ``d``, self pairs included."""
    pts = L.place_points(L.read_table(spark, sf_dir, "places"))
    left = pts.select(F.col("place_id").alias("left_place_id"), F.col("x").alias("cx"), F.col("y").alias("cy"))
    right = pts.select(F.col("place_id").alias("right_place_id"), "x", "y")
    pairs = J.distance_join(left, right, d, strict=True, centres_small=None)
    return pairs.select("left_place_id", "right_place_id", "distance")


def place_neighbour_counts(spark: SparkSession, sf_dir: str, radius: float = 0.1) -> DataFrame:
    """For each place, the place rows within a circle round it (itself too)."""
    pts = L.place_points(L.read_table(spark, sf_dir, "places"))
    centres = pts.dropDuplicates(["place_id"]).select("place_id", F.col("x").alias("cx"), F.col("y").alias("cy"))
    weighted = pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("_w"))
    pairs = J.distance_join(centres, weighted, radius, distance_col=None)
    return pairs.groupBy("place_id").agg(F.sum("_w").alias("neighbours"))


def county_mean_lst(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean land surface temperature (kelvin) of swath points per county."""
    pts = swath_points(L.read_table(spark, sf_dir, "granules"), L.read_table(spark, sf_dir, "swath_rows"))
    pts = pts.where(F.col("lst").isNotNull() & (F.col("lst") != 0)).select(F.col("lon").alias("x"), F.col("lat").alias("y"), "lst")
    counties = L.county_shapes(L.read_table(spark, sf_dir, "counties")).select("geoid", "xmin", "ymin", "xmax", "ymax", "edges")
    pairs = J.join_points_to_shapes(pts, counties, "geoid", cell_size=COUNTY_CELL)
    return pairs.groupBy("geoid").agg(F.count(F.lit(1)).alias("observations"), F.avg(F.col("lst") * 0.02).alias("mean_lst_k"))


# Reference SQL (DuckDB) for the rectangle and distance joins: brute-force
# theta joins over the raw tables.
_PICKUPS_CTE = r"""
p AS (
  SELECT trip_id, CAST(trim(pickup_lon) AS DOUBLE) AS x, CAST(trim(pickup_lat) AS DOUBLE) AS y
  FROM trips
  WHERE regexp_full_match(trim(pickup_lon), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(pickup_lat), '[+-]?[0-9]+(\.[0-9]+)?')
)"""

ZIP_PICKUP_COUNTS_SQL = "WITH" + _PICKUPS_CTE + """,
z AS (SELECT DISTINCT zcta, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
      FROM zip_boxes WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL)
SELECT zcta, count(*) AS pickups FROM z JOIN p ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax
GROUP BY zcta
"""

ENVELOPE_POINT_JOIN_SQL = "WITH" + _PICKUPS_CTE + """,
z AS (SELECT zcta, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
      FROM zip_boxes WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL)
SELECT zcta, trip_id, p.x AS pickup_x, p.y AS pickup_y
FROM z JOIN p ON p.x > z.xmin AND p.x < z.xmax AND p.y > z.ymin AND p.y < z.ymax
WHERE z.xmin >= -74.02 AND z.xmax <= -73.90 AND z.ymin >= 40.70 AND z.ymax <= 40.82
"""

PLACE_DISTANCE_SELF_JOIN_SQL = """
WITH p AS (SELECT place_id, lon AS x, lat AS y FROM places WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT a.place_id AS left_place_id, b.place_id AS right_place_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM p a JOIN p b ON abs(a.x - b.x) < 0.001 AND abs(a.y - b.y) < 0.001
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 0.001
"""

PLACE_NEIGHBOUR_COUNTS_SQL = """
WITH p AS (SELECT place_id, lon AS x, lat AS y FROM places WHERE lon IS NOT NULL AND lat IS NOT NULL),
c AS (SELECT DISTINCT place_id, x, y FROM p)
SELECT c.place_id, count(*) AS neighbours
FROM c JOIN p ON abs(c.x - p.x) <= 0.1 AND abs(c.y - p.y) <= 0.1
WHERE sqrt((c.x - p.x) * (c.x - p.x) + (c.y - p.y) * (c.y - p.y)) <= 0.1
GROUP BY c.place_id
"""

ZIP_PLACE_MATCH_COUNTS_SQL = """
WITH z AS (SELECT least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
           FROM zip_boxes WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL),
p AS (SELECT lon AS x, lat AS y FROM places WHERE lon IS NOT NULL AND lat IS NOT NULL),
a AS (SELECT count(*) AS n FROM z JOIN p ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax),
zd AS (SELECT DISTINCT * FROM z), pd AS (SELECT DISTINCT * FROM p),
d AS (SELECT count(*) AS n FROM zd JOIN pd ON pd.x BETWEEN zd.xmin AND zd.xmax AND pd.y BETWEEN zd.ymin AND zd.ymax)
SELECT a.n AS pairs_all, d.n AS pairs_distinct FROM a, d
"""


def place_neighbour_groups(spark: SparkSession, sf_dir: str, radius: float = 0.1) -> DataFrame:
    """For each place, the sorted ids of the place rows within ``radius``
    (boundary included, itself and repeated rows included): the grouped form
    of the distance join. A group holds one neighbourhood, so its size is
    bounded by local density; ``place_neighbour_counts`` is the counted form."""
    pts = L.place_points(L.read_table(spark, sf_dir, "places"))
    centres = pts.dropDuplicates(["place_id"]).select("place_id", F.col("x").alias("cx"), F.col("y").alias("cy"))
    others = pts.select(F.col("place_id").alias("neighbour_id"), "x", "y")
    pairs = J.distance_join(centres, others, radius, distance_col=None)
    return sorted_lists(pairs.select("place_id", "neighbour_id"), "place_id", "neighbour_id", "neighbour_ids")
