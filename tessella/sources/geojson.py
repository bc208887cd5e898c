"""GeoJSON feature lines: write a polygon layer, read it back.

Writing builds each Feature with ``to_json`` (numbers keep their exact double
text) and ``spark.write.text``, one UTF-8 line per feature. Reading parses the
lines with ``from_json``; the coordinates are first taken as raw JSON text and
then parsed at the nesting depth their geometry type implies, so Polygon and
MultiPolygon features share one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FEATURE_SCHEMA = "type STRING, geometry STRUCT<type: STRING, coordinates: STRING>, properties STRING"


def _xy(v):
    return F.array(v["x"], v["y"])


def feature_lines(layer: DataFrame, properties: list[str]) -> DataFrame:
    """One GeoJSON Feature text per row of a layer with ``kind`` and ``parts``."""
    poly = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.transform(F.col("parts")[0], lambda r: F.transform(r, _xy)).alias("coordinates")))
    multi = F.to_json(
        F.struct(
            F.lit("MultiPolygon").alias("type"),
            F.transform(F.col("parts"), lambda p: F.transform(p, lambda r: F.transform(r, _xy))).alias("coordinates"),
        )
    )
    geom = F.when(F.col("kind") == "POLYGON", poly).otherwise(multi)
    props = F.to_json(F.struct(*properties), {"ignoreNullFields": "false"})
    line = F.concat(F.lit('{"type":"Feature","geometry":'), geom, F.lit(',"properties":'), props, F.lit("}"))
    return layer.select(line.alias("value"))


def write_features(layer: DataFrame, path: str, properties: list[str]) -> None:
    feature_lines(layer, properties).write.mode("overwrite").option("encoding", "UTF-8").text(path)


def read_features(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Features as rows: the properties' columns, ``kind`` and ``parts``."""
    raw = spark.read.text(path).select(F.from_json("value", _FEATURE_SCHEMA).alias("f"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")

    def ring(r):
        return F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))

    parts = F.when(gtype == "Polygon", F.array(F.transform(poly, ring))).when(
        gtype == "MultiPolygon", F.transform(multi, lambda p: F.transform(p, ring))
    )
    kind = F.when(gtype == "Polygon", F.lit("POLYGON")).when(gtype == "MultiPolygon", F.lit("MULTIPOLYGON"))
    props = F.from_json(F.col("f.properties"), properties_schema)
    return raw.select(props.alias("p"), kind.alias("kind"), parts.alias("parts")).select("p.*", "kind", "parts")
