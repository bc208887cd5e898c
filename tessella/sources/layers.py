"""Spatial layers built from the raw tables.

Each function takes a DataFrame of the raw table and returns a layer with
typed coordinates or parsed shapes. Rows that cannot be read are dropped here;
the loading jobs in ``tessella.plans.loading`` keep them in quarantine tables
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import geometry as G
from tessella.functions.text import coordinate_run, decimal_or_null, let, run_is_readable, run_to_vertices
from tessella.session import table_path

# The city study box C (xmin, ymin, xmax, ymax) in degrees used by the city maps.
CITY_BOX = (-74.26, 40.49, -73.70, 40.92)
# The continental US map bounds (xmin, ymin, xmax, ymax) in degrees.
US_BOUNDS = (-126.790180, 24.863836, -64.630926, 50.0)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def pickups(trips: DataFrame, *keep: str) -> DataFrame:
    """Trip pickups with readable decimal text as (trip_id, x, y, *keep)."""
    df = trips.select(
        "trip_id", *keep, decimal_or_null("pickup_lon").alias("x"), decimal_or_null("pickup_lat").alias("y")
    )
    return df.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def dropoffs(trips: DataFrame, *keep: str) -> DataFrame:
    df = trips.select(
        "trip_id", *keep, decimal_or_null("dropoff_lon").alias("x"), decimal_or_null("dropoff_lat").alias("y")
    )
    return df.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def in_box(x: str, y: str, box) -> F.Column:
    xmin, ymin, xmax, ymax = box
    return (F.col(x) >= xmin) & (F.col(x) <= xmax) & (F.col(y) >= ymin) & (F.col(y) <= ymax)


def place_points(places: DataFrame, *keep: str) -> DataFrame:
    """Places with both coordinates as (place_id, x, y, *keep)."""
    return places.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "place_id", *keep, F.col("lon").alias("x"), F.col("lat").alias("y")
    )


def with_shape(df: DataFrame, wkt_col: str) -> DataFrame:
    """Parse polygonal WKT and add bounding box and edge array; bad rows
    keep ``error`` set and null geometry."""
    df = G.with_polygon_wkt(df, wkt_col)
    for k, v in G.bbox_cols(G.vertices_of(F.col("parts"))).items():
        df = df.withColumn(k, v)
    return df.withColumn("edges", G.edges_of(F.col("parts")))


def landmark_shapes(landmarks: DataFrame, *keep: str) -> DataFrame:
    """Landmarks whose WKT loads, with parts, box and edges."""
    cols = ["landmark_id", *keep, "geom_wkt"]
    df = with_shape(landmarks.select(*dict.fromkeys(cols)), "geom_wkt")
    return df.where(F.col("error").isNull()).drop("error", "geom_wkt")


def county_shapes(counties: DataFrame, *keep: str) -> DataFrame:
    cols = ["geoid", *keep, "wkt"]
    df = with_shape(counties.select(*dict.fromkeys(cols)), "wkt")
    return df.where(F.col("error").isNull()).drop("error", "wkt")


def zip_rectangles(zip_boxes: DataFrame, distinct: bool = True) -> DataFrame:
    """Zip boxes with four ordinates as normalised rectangles.

    Rows equal in zcta are copies, so ``distinct`` keeps one per zcta.
    """
    df = zip_boxes.where(
        F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("x2").isNotNull() & F.col("y2").isNotNull()
    )
    if distinct:
        df = df.dropDuplicates(["zcta"])
    return df.select("zcta", *[v.alias(k) for k, v in G.normalised_box("x1", "y1", "x2", "y2").items()])


def rectangle_shapes(rects: DataFrame) -> DataFrame:
    """Rectangles as polygon shapes with edges (for the point joins)."""
    ring = G.rectangle_ring("xmin", "ymin", "xmax", "ymax")
    return rects.withColumn("parts", F.array(F.array(ring))).withColumn("edges", G.edges_of(F.col("parts")))


def road_lines(roads: DataFrame, *keep: str) -> DataFrame:
    """Roads whose path reads as a line of two or more vertices, one per road_id."""
    df = roads.dropDuplicates(["road_id"]).select("road_id", *keep, coordinate_run("path").alias("_t"))
    df = df.where(run_is_readable(F.col("_t"), 4)).withColumn("vertices", run_to_vertices(F.col("_t"))).drop("_t")
    return df


def road_outlines(roads: DataFrame, *keep: str) -> DataFrame:
    """Roads whose outline is a closed ring of four or more vertices, one per road_id."""

    def closed(t: F.Column) -> F.Column:
        x1, y1, x2, y2 = (F.try_element_at(t, F.lit(i)).try_cast("double") for i in (1, 2, -2, -1))
        return (x1 == x2) & (y1 == y2)

    # One look at the text decides whether it is read: a filter on the finished ring would read it again for every use.
    df = roads.dropDuplicates(["road_id"]).where(let(coordinate_run("outline"), lambda t: run_is_readable(t, 8) & closed(t)))
    df = df.select("road_id", *keep, F.array(F.array(run_to_vertices(coordinate_run("outline")))).alias("parts"))
    for k, v in G.bbox_cols(G.vertices_of(F.col("parts"))).items():
        df = df.withColumn(k, v)
    return df.withColumn("edges", G.edges_of(F.col("parts")))


def as_layer(df: DataFrame, geometry: str = "parts", key: str | None = None) -> DataFrame:
    """Treat a table's geometry column as a layer, its other columns as attributes.

    A point column (struct of x and y) becomes the columns ``x`` and ``y``. A
    polygonal one must have the ``parts`` shape and gets the box and edge
    columns that the spatial operators need."""
    from pyspark.sql.types import ArrayType, StructType

    t = df.schema[geometry].dataType
    if isinstance(t, StructType) and t.fieldNames() == ["x", "y"]:
        return df.withColumns({"x": F.col(geometry)["x"], "y": F.col(geometry)["y"]}).drop(geometry)
    ok = (
        isinstance(t, ArrayType)
        and isinstance(t.elementType, ArrayType)
        and isinstance(t.elementType.elementType, ArrayType)
        and isinstance(t.elementType.elementType.elementType, StructType)
        and {"x", "y"} <= set(t.elementType.elementType.elementType.fieldNames())
    )
    if not ok:
        raise TypeError(f"column {geometry!r} is neither struct<x, y> nor array<array<array<struct<x, y>>>>")
    if key is not None and key not in df.columns:
        raise KeyError(key)
    out = df.withColumnRenamed(geometry, "parts") if geometry != "parts" else df
    for k, v in G.bbox_cols(G.vertices_of(F.col("parts"))).items():
        out = out.withColumn(k, v)
    return out.withColumn("edges", G.edges_of(F.col("parts")))
