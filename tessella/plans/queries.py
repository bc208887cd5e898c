"""Range and nearest-neighbour jobs.

Range windows are plain comparisons on coordinate or box columns, kept as
separate conjuncts so Catalyst pushes them into the Parquet scan. kNN is a
top-k (per-partition heaps merged once); the kNN join grows its search radius
round by round until every query point's k-th neighbour is inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tessella.plans.joins import landmark_centroid_points, road_segments
from tessella.sources import layers as L
from tessella.sources.swath import swath_points

# Range window (xmin, ymin, xmax, ymax) over the continental US in degrees.
US_RANGE_WINDOW = (-90.01, 30.01, -80.01, 40.01)
# kNN query point (lon, lat) and k.
KNN_POINT = (-84.01, 34.01)
KNN_K = 1000
# Window (xmin, ymin, xmax, ymax) of the landmark range query.
LANDMARK_WINDOW = (-74.00, 40.70, -73.95, 40.80)
# The whole-world window in degrees.
WORLD_WINDOW = (-180.0, -90.0, 180.0, 90.0)
# Window in BC Albers metres (xmin, ymin, xmax, ymax).
ALBERS_WINDOW = (1500000.0, -2000000.0, 3500000.0, 0.0)


def _in_window(x: str, y: str, w) -> F.Column:
    x0, y0, x1, y1 = w
    return (F.col(x) >= x0) & (F.col(x) <= x1) & (F.col(y) >= y0) & (F.col(y) <= y1)


def _box_within(w) -> F.Column:
    x0, y0, x1, y1 = w
    return (F.col("xmin") >= x0) & (F.col("xmax") <= x1) & (F.col("ymin") >= y0) & (F.col("ymax") <= y1)


def places_range_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places inside the US window, boundary included."""
    p = L.read_table(spark, sf_dir, "places").select("place_id", "lon", "lat")
    return p.where(_in_window("lon", "lat", US_RANGE_WINDOW))


def landmarks_in_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landmark polygons covered by the window: every vertex inside it."""
    s = L.landmark_shapes(L.read_table(spark, sf_dir, "landmarks"), "mtfcc")
    return s.where(_box_within(LANDMARK_WINDOW)).select("landmark_id", "mtfcc")


def county_world_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counties covered by the whole-world window (touching allowed)."""
    s = L.county_shapes(L.read_table(spark, sf_dir, "counties"))
    return s.where(_box_within(WORLD_WINDOW)).select("geoid")


def swath_range_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Satellite observations expanded from swath arrays, inside the US window."""
    pts = swath_points(L.read_table(spark, sf_dir, "granules"), L.read_table(spark, sf_dir, "swath_rows"))
    return pts.where(_in_window("lon", "lat", US_RANGE_WINDOW))



# Reference SQL (DuckDB) for the window and kNN queries.
PLACES_RANGE_QUERY_SQL = """
SELECT place_id, lon, lat FROM places WHERE lon BETWEEN -90.01 AND -80.01 AND lat BETWEEN 30.01 AND 40.01
"""

PLACES_KNN_SQL = """
WITH d AS (SELECT place_id, lon, lat, sqrt((lon + 84.01) * (lon + 84.01) + (lat - 34.01) * (lat - 34.01)) AS distance
           FROM places WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY distance, place_id) AS INTEGER) AS rank, place_id, lon, lat, distance
FROM d ORDER BY distance, place_id LIMIT 1000
"""
