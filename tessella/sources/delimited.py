"""Layers from delimited text files (CSV / TSV without headers).

Text feeds name their fields by position, so the readers take column offsets:
points from two columns, rectangles from four, polygons and lines from a run
of x,y fields, shapes from a WKT column. All fields are read as strings (no
schema inference, leading zeros kept) and converted with the same checks as
the table layers. A bad-row policy decides what happens to unreadable rows:
``'fail'`` raises, ``'skip'`` drops them, ``'null'`` keeps them with a null
geometry and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import geometry as G
from tessella.functions.text import DECIMAL_PATTERN, decimal_or_null, run_to_vertices

POLICIES = ("fail", "skip", "null")


def read_delimited(spark: SparkSession, path: str, sep: str = ",", columns: int | None = None) -> DataFrame:
    """Headerless delimited text as string columns ``_c0.._cN``."""
    df = spark.read.option("sep", sep).option("header", "false").option("inferSchema", "false").option("mode", "PERMISSIVE").csv(path)
    if columns is not None:
        df = df.select(*[F.col(f"_c{i}") if f"_c{i}" in df.columns else F.lit(None).cast("string").alias(f"_c{i}") for i in range(columns)])
    return df


def _apply_policy(df: DataFrame, reason: F.Column, policy: str) -> DataFrame:
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    df = df.withColumn("error", reason)
    if policy == "skip":
        return df.where(F.col("error").isNull()).drop("error")
    if policy == "fail":
        bad = df.where(F.col("error").isNotNull()).select("error").limit(1).collect()
        if bad:
            raise ValueError(f"unreadable row: {bad[0]['error']}")
        return df.drop("error")
    return df


def points_from_columns(df: DataFrame, x_col: str, y_col: str, carry: list[str] | None = None, policy: str = "skip") -> DataFrame:
    """Point layer (x, y, carried columns) from two text columns."""
    carry = list(carry or [])
    out = df.select(*carry, decimal_or_null(x_col).alias("x"), decimal_or_null(y_col).alias("y"))
    reason = F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("unreadable coordinate"))
    return _apply_policy(out, reason, policy)


def rectangles_from_columns(df: DataFrame, cols: tuple[str, str, str, str], carry: list[str] | None = None, policy: str = "skip") -> DataFrame:
    """Rectangle layer from two opposite corners given as four text columns."""
    carry = list(carry or [])
    v = [decimal_or_null(c) for c in cols]
    # least/greatest skip nulls, so readability is judged on the four inputs.
    readable = v[0].isNotNull() & v[1].isNotNull() & v[2].isNotNull() & v[3].isNotNull()
    box = G.normalised_box(*v)
    out = df.select(*carry, *[F.when(readable, e).alias(k) for k, e in box.items()], F.when(~readable, F.lit("unreadable coordinate")).alias("_err"))
    return _apply_policy(out, F.col("_err"), policy).drop("_err")


def read_fields(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless delimited lines of any length as ``fields: array<string>``.

    Coordinate runs differ in length from line to line, and a CSV reader
    fixes the column count from the first line, so run-based layers read
    lines as text and split them."""
    import re

    return spark.read.text(path).select(F.split(F.col("value"), re.escape(sep)).alias("fields"))


def _run_tokens(start: int, end: int | None) -> F.Column:
    """Trimmed fields ``start`` to ``end`` (inclusive; None: to the last)."""
    f = F.col("fields")
    length = (F.size(f) - F.lit(start)) if end is None or end < 0 else F.lit(end - start + 1)
    return F.transform(F.slice(f, start + 1, F.greatest(length, F.lit(0))), lambda t: F.trim(t))


def _carry(carry: dict[str, int] | None) -> list[F.Column]:
    return [F.col("fields")[i].alias(name) for name, i in (carry or {}).items()]


def polygons_from_run(df: DataFrame, start: int = 0, end: int | None = None, carry: dict[str, int] | None = None, policy: str = "skip") -> DataFrame:
    """Polygon layer from a closed run of x,y fields (one ring per line) of a
    ``read_fields`` table; ``carry`` names fields to keep by index."""
    out = df.select(*_carry(carry), _run_tokens(start, end).alias("_t"))
    ok = F.forall("_t", lambda v: v.rlike(DECIMAL_PATTERN)) & (F.size("_t") % 2 == 0) & (F.size("_t") >= 8)
    out = out.withColumn("_ring", F.when(ok, run_to_vertices(F.col("_t"))))
    closed = (F.col("_ring")[0]["x"] == F.element_at("_ring", -1)["x"]) & (F.col("_ring")[0]["y"] == F.element_at("_ring", -1)["y"])
    out = out.withColumn("_err", F.when(~ok, F.lit("unreadable run")).when(~closed, F.lit("open ring")))
    out = out.withColumn("parts", F.when(ok & closed, F.array(F.array(F.col("_ring"))))).drop("_t", "_ring")
    for k, v in G.bbox_cols(G.vertices_of(F.col("parts"))).items():
        out = out.withColumn(k, v)
    return _apply_policy(out, F.col("_err"), policy).drop("_err")


def linestrings_from_run(df: DataFrame, start: int = 0, end: int | None = None, carry: dict[str, int] | None = None, policy: str = "skip") -> DataFrame:
    """Line layer from a run of x,y fields (two or more vertices, not closed)."""
    out = df.select(*_carry(carry), _run_tokens(start, end).alias("_t"))
    ok = F.forall("_t", lambda v: v.rlike(DECIMAL_PATTERN)) & (F.size("_t") % 2 == 0) & (F.size("_t") >= 4)
    out = out.withColumn("_err", F.when(~ok, F.lit("unreadable run")))
    out = out.withColumn("vertices", F.when(ok, run_to_vertices(F.col("_t")))).drop("_t")
    for k, v in G.bbox_cols(F.col("vertices")).items():
        out = out.withColumn(k, v)
    return _apply_policy(out, F.col("_err"), policy).drop("_err")


def shapes_from_wkt(df: DataFrame, wkt_col: str, carry: list[str] | None = None, policy: str = "skip") -> DataFrame:
    """Polygon layer from a WKT column of a delimited file (TSV in practice)."""
    carry = list(carry or [])
    out = G.with_polygon_wkt(df.select(*carry, F.col(wkt_col).alias("_wkt")), "_wkt").drop("_wkt")
    for k, v in G.bbox_cols(G.vertices_of(F.col("parts"))).items():
        out = out.withColumn(k, v)
    return _apply_policy(out, F.col("error"), policy)
