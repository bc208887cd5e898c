"""Satellite swath granules expanded to observation points.

A granule delivers named arrays: a coarse location grid (``Latitude``,
``Longitude``, one row per scan line) and measurement arrays on a finer grid.
Location cell (i, j) takes its measurements from data cell
(offset + increment*i, offset + increment*j). The expansion is a join at scan
line granularity followed by ``posexplode``, so it scales with the number of
lines and never gathers a granule in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measurement arrays carried by each point, in output order.
SWATH_VARIABLES = ["LST", "QC", "Error_LST", "Emis_31", "Emis_32"]
# The location-to-data grid mapping of the land temperature product.
SWATH_INCREMENT = 5
SWATH_OFFSET = 2


def listed_lines(granules: DataFrame, swath_rows: DataFrame) -> DataFrame:
    """Scan lines of granules named in the manifest (trimmed, any case), each
    identical repeated line once."""
    listed = granules.select(F.lower(F.trim("granule")).alias("_g")).distinct()
    rows = swath_rows.dropDuplicates(["granule", "variable", "line"]).withColumn("_g", F.lower(F.trim("granule")))
    return rows.join(listed, "_g", "left_semi").drop("_g")


def swath_points(
    granules: DataFrame,
    swath_rows: DataFrame,
    variables: list[str] = SWATH_VARIABLES,
    increment: int = SWATH_INCREMENT,
    offset: int = SWATH_OFFSET,
) -> DataFrame:
    """One row per (granule, i, j) location cell with lon, lat and raw
    measurements (null where a line or element is missing)."""
    lines = listed_lines(granules, swath_rows)
    lat = lines.where(F.col("variable") == "Latitude").select("granule", "line", F.col("samples").alias("_lat"))
    lon = lines.where(F.col("variable") == "Longitude").select("granule", "line", F.col("samples").alias("_lon"))
    loc = lat.join(lon, ["granule", "line"]).withColumn("_dl", F.col("line") * increment + offset)
    data = (
        lines.where(F.col("variable").isin(variables))
        .groupBy("granule", F.col("line").alias("_dl"))
        .pivot("variable", variables)
        .agg(F.first("samples"))
    )
    data = data.select("granule", "_dl", *[F.col(v).alias(f"_d_{v}") for v in variables])
    j = loc.join(data, ["granule", "_dl"], "left")
    j = j.select("granule", "line", "_lon", *[f"_d_{v}" for v in variables], F.posexplode("_lat").alias("sample", "_la"))
    pts = j.select(
        "granule",
        F.col("line").cast("int"),
        F.col("sample").cast("int"),
        F.try_element_at("_lon", F.col("sample") + 1).alias("lon"),
        F.col("_la").alias("lat"),
        *[
            F.try_element_at(f"_d_{v}", F.lit(offset + 1) + F.col("sample") * increment).cast("double").alias(v.lower())
            for v in variables
        ],
    )
    return pts.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
