"""Spatial layout jobs over the pickup layer: cell tables and clustering.

The cell tables are stored below the session's checkpoint folder so other
layers can be bucketed by the same layout; the clustered pickup layer is
stored sorted by Z-order so range queries skip most files and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import layout as LO
from tessella.session import new_table_path
from tessella.sources import layers as L

# The city study box C (xmin, ymin, xmax, ymax).
BOX = L.CITY_BOX
# Split a cell holding more than this many pickups.
CELL_CAPACITY = 1000


def _pickups_in_box(spark: SparkSession, sf_dir: str, *keep: str) -> DataFrame:
    return L.pickups(L.read_table(spark, sf_dir, "trips"), *keep).where(L.in_box("x", "y", BOX))


def cells_quad(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quadrant cells split until each holds at most 1000 pickups (depth < 12)."""
    return LO.quad_cells(_pickups_in_box(spark, sf_dir), BOX, CELL_CAPACITY, 12)


def kdb_cell_table(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, str]:
    """Build and store the KDB cell table; returns (non-empty leaves, path of
    the stored table of all leaves)."""
    path = new_table_path(spark, "kdb_cells")
    LO.kdb_cells(spark, _pickups_in_box(spark, sf_dir), BOX, CELL_CAPACITY, 16).write.parquet(path)
    return spark.read.parquet(path).where(F.col("n") > 0), path


def cells_kdb(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal-count cells from recursive median splits, stored for reuse."""
    return kdb_cell_table(spark, sf_dir)[0]


def cells_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trip dropoffs bucketed by the KDB cells built from the pickups."""
    _, path = kdb_cell_table(spark, sf_dir)
    cells = spark.read.parquet(path)
    drops = L.dropoffs(L.read_table(spark, sf_dir, "trips"))
    return LO.assign_to_cells(drops, cells, BOX).select("trip_id", "cell_id")


def cells_quad_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trip dropoffs bucketed by the quadrant cells built from the pickups."""
    path = new_table_path(spark, "quad_cells")
    cells_quad(spark, sf_dir).write.parquet(path)
    drops = L.dropoffs(L.read_table(spark, sf_dir, "trips"))
    return LO.assign_to_quad_cells(drops, spark.read.parquet(path), BOX).select("trip_id", "cell_id")


def cells_str(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixty-four STR cells: eight x strips, each cut into eight by y."""
    pts = _pickups_in_box(spark, sf_dir, "received_at")
    parts = LO.file_count(pts.count(), spark.sparkContext.defaultParallelism)
    return LO.str_cells(pts, 8, 8, parts).select(F.col("cell_id").cast("int"), "xmin", "ymin", "xmax", "ymax", F.col("n").cast("long"))


def clustered_pickups(spark: SparkSession, sf_dir: str, path: str | None = None) -> str:
    """Store every readable pickup with its Z-order key, sorted by the key."""
    pts = L.pickups(L.read_table(spark, sf_dir, "trips")).withColumn("z_key", LO.z_key("x", "y", BOX))
    path = path or new_table_path(spark, "pickups_clustered")
    parts = LO.file_count(pts.count(), spark.sparkContext.defaultParallelism)
    LO.write_clustered(pts.select("trip_id", "x", "y", "z_key"), path, "z_key", parts, tie="trip_id")
    return path


def cluster_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pickup layer stored in Z-order, read back."""
    return spark.read.parquet(clustered_pickups(spark, sf_dir))


# Query windows (window_id, xmin, ymin, xmax, ymax) answered from the clustered copy.
RANGE_WINDOWS = [
    (1, -74.00, 40.74, -73.97, 40.77),
    (2, -73.83, 40.62, -73.74, 40.67),
    (3, -74.26, 40.49, -73.70, 40.92),
    (4, -73.95, 40.80, -73.94, 40.81),
    (5, -0.0001, -0.0001, 0.0001, 0.0001),
]


def range_clustered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the pickup layer once, then count pickups in each window.

    Each window is its own filtered scan of the clustered copy, so the box
    predicates reach Parquet and row groups outside the window are skipped.
    """
    layer = spark.read.parquet(clustered_pickups(spark, sf_dir))
    out = None
    for wid, x0, y0, x1, y1 in RANGE_WINDOWS:
        c = layer.where((F.col("x") >= x0) & (F.col("x") <= x1) & (F.col("y") >= y0) & (F.col("y") <= y1)).agg(
            F.lit(wid).alias("window_id"), F.count(F.lit(1)).alias("pickups")
        )
        out = c if out is None else out.unionByName(c)
    return out


def range_clustered_files_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files, row groups and rows that each window has to read of the clustered pickups, beside all there are."""
    groups = LO.row_group_boxes(spark.read.parquet(clustered_pickups(spark, sf_dir)))
    windows = [
        F.struct(F.lit(wid).alias("window_id"), ((F.col("xmin") <= x1) & (F.col("xmax") >= x0) & (F.col("ymin") <= y1) & (F.col("ymax") >= y0)).alias("hit"))
        for wid, x0, y0, x1, y1 in RANGE_WINDOWS
    ]
    return groups.select("file", "rows", F.inline(F.array(*windows))).groupBy("window_id").agg(
        F.count_distinct(F.when(F.col("hit"), F.col("file"))).alias("files_read"), F.count_distinct("file").alias("files"),
        F.count_if("hit").alias("row_groups_read"), F.count(F.lit(1)).alias("row_groups"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("rows"))), F.lit(0)).alias("rows_read"),
    )


# Reference SQL (DuckDB): window counts over a plain scan of the raw table.
RANGE_CLUSTERED_SQL = r"""
WITH p AS (
  SELECT CAST(trim(pickup_lon) AS DOUBLE) AS x, CAST(trim(pickup_lat) AS DOUBLE) AS y
  FROM trips
  WHERE regexp_full_match(trim(pickup_lon), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(pickup_lat), '[+-]?[0-9]+(\.[0-9]+)?')
),
w AS (SELECT * FROM (VALUES (1, -74.00, 40.74, -73.97, 40.77), (2, -73.83, 40.62, -73.74, 40.67),
                            (3, -74.26, 40.49, -73.70, 40.92), (4, -73.95, 40.80, -73.94, 40.81),
                            (5, -0.0001, -0.0001, 0.0001, 0.0001)) t(window_id, x0, y0, x1, y1))
SELECT w.window_id, count(p.x) AS pickups FROM w LEFT JOIN p ON p.x BETWEEN w.x0 AND w.x1 AND p.y BETWEEN w.y0 AND w.y1
GROUP BY w.window_id
"""

# Reference SQL (DuckDB): STR cells from global row positions.
CELLS_STR_SQL = r"""
WITH p AS (
  SELECT trip_id, received_at, CAST(trim(pickup_lon) AS DOUBLE) AS x, CAST(trim(pickup_lat) AS DOUBLE) AS y
  FROM trips
  WHERE regexp_full_match(trim(pickup_lon), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(pickup_lat), '[+-]?[0-9]+(\.[0-9]+)?')
),
c AS (SELECT * FROM p WHERE x BETWEEN -74.26 AND -73.70 AND y BETWEEN 40.49 AND 40.92),
n AS (SELECT count(*) AS n FROM c),
s AS (SELECT c.*, CAST(floor((row_number() OVER (ORDER BY x, y, trip_id, received_at) - 1) / ceil(n.n / 8.0)) AS INTEGER) AS strip FROM c, n),
m AS (SELECT strip, count(*) AS m FROM s GROUP BY strip),
t AS (SELECT s.*, CAST(floor((row_number() OVER (PARTITION BY s.strip ORDER BY y, x, trip_id, received_at) - 1) / ceil(m.m / 8.0)) AS INTEGER) AS slot
      FROM s JOIN m USING (strip))
SELECT strip * 8 + slot AS cell_id, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax, count(*) AS n
FROM t GROUP BY strip * 8 + slot
"""
