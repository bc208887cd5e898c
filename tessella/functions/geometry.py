"""Polygon and line geometry as plain Spark columns.

A polygonal shape is held as ``parts: array<array<array<struct<x, y>>>>``
(part > ring > vertex; ring 0 of a part is its shell, the rest are holes, rings
are closed) next to flat bounding-box columns ``xmin, ymin, xmax, ymax``. A
point is just two double columns. Every function here returns a Column built
from Spark SQL expressions (higher-order ``transform``/``aggregate`` over the
vertex arrays), so all geometry work runs inside the JVM without Python
workers. Box columns stay flat so that filters on them reach Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.text import let

# A WKT number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent. Upper case because WKT text is upper-cased first.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(E[+-]?[0-9]+)?"
VERTEX_PATTERN = rf"^{_NUM} {_NUM}$"
_RING = r"\([^()]+\)"
POLYGON_PATTERN = rf"^POLYGON\({_RING}(,{_RING})*\)$"
MULTIPOLYGON_PATTERN = rf"^MULTIPOLYGON\(\({_RING}(,{_RING})*\)(,\({_RING}(,{_RING})*\))*\)$"


def _normalise_wkt(c: Column) -> Column:
    """Upper case, single spaces, no spaces next to parentheses or commas."""
    s = F.regexp_replace(F.upper(F.trim(c)), r"\s+", " ")
    return F.trim(F.regexp_replace(s, r" ?([(),]) ?", "$1"))


def polygon_wkt_struct(wkt: Column) -> Column:
    """struct(kind, parts, error) parsed from POLYGON / MULTIPOLYGON WKT."""

    def with_text(s):
        kind = F.when(s.rlike(POLYGON_PATTERN), F.lit("POLYGON")).when(s.rlike(MULTIPOLYGON_PATTERN), F.lit("MULTIPOLYGON"))

        def with_kind(k):
            part_texts = F.when(k == "POLYGON", F.array(F.regexp_extract(s, r"^POLYGON\(\((.*)\)\)$", 1))).when(
                k == "MULTIPOLYGON", F.split(F.regexp_extract(s, r"^MULTIPOLYGON\(\(\((.*)\)\)\)$", 1), r"\)\),\(\(")
            )
            texts = F.transform(part_texts, lambda p: F.transform(F.split(p, r"\),\("), lambda r: F.split(r, ",")))

            def with_texts(t):
                ok = F.forall(F.flatten(F.flatten(t)), lambda v: v.rlike(VERTEX_PATTERN))
                parsed = F.transform(
                    t,
                    lambda p: F.transform(
                        p,
                        lambda r: F.transform(
                            r,
                            lambda v: F.struct(
                                F.substring_index(v, " ", 1).try_cast("double").alias("x"),
                                F.substring_index(v, " ", -1).try_cast("double").alias("y"),
                            ),
                        ),
                    ),
                )

                def with_parts(parts):
                    rings = F.flatten(parts)
                    too_few = F.exists(rings, lambda r: F.size(r) < 4)
                    open_ring = F.exists(
                        rings, lambda r: (r[0]["x"] != F.element_at(r, -1)["x"]) | (r[0]["y"] != F.element_at(r, -1)["y"])
                    )
                    error = (
                        F.when(wkt.isNull(), F.lit("null"))
                        .when(s.rlike("EMPTY"), F.lit("empty"))
                        .when(parts.isNull(), F.lit("malformed"))
                        .when(too_few, F.lit("too few vertices"))
                        .when(open_ring, F.lit("open ring"))
                    )
                    return F.struct(
                        F.when(error.isNull(), k).alias("kind"),
                        F.when(error.isNull(), parts).alias("parts"),
                        error.alias("error"),
                    )

                return let(F.when(k.isNotNull() & ok, parsed), with_parts)

            return let(texts, with_texts)

        return let(kind, with_kind)

    return let(_normalise_wkt(wkt), with_text)


def with_polygon_wkt(df: DataFrame, wkt_col: str, prefix: str = "") -> DataFrame:
    """Parse POLYGON / MULTIPOLYGON WKT (any case and spacing).

    Adds ``{prefix}kind`` ('POLYGON' / 'MULTIPOLYGON'), ``{prefix}parts`` and
    ``{prefix}error``: null for a loaded shape, else the reason it was refused
    ('null', 'empty', 'malformed', 'too few vertices', 'open ring'). ``parts``
    is null whenever ``error`` is not.
    """
    g = f"{prefix}_wkt_g"
    df = df.withColumn(g, polygon_wkt_struct(F.col(wkt_col)))
    return (
        df.withColumn(f"{prefix}kind", F.col(g)["kind"])
        .withColumn(f"{prefix}parts", F.col(g)["parts"])
        .withColumn(f"{prefix}error", F.col(g)["error"])
        .drop(g)
    )


def vertices_of(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def vertex_count(parts: Column) -> Column:
    return F.aggregate(F.flatten(parts), F.lit(0), lambda acc, r: acc + F.size(r))


def ring_count(parts: Column) -> Column:
    return F.size(F.flatten(parts))


def bbox_cols(vertices: Column) -> dict[str, Column]:
    """Least and greatest x and y of a vertex array."""
    return {
        "xmin": F.array_min(F.transform(vertices, lambda v: v["x"])),
        "ymin": F.array_min(F.transform(vertices, lambda v: v["y"])),
        "xmax": F.array_max(F.transform(vertices, lambda v: v["x"])),
        "ymax": F.array_max(F.transform(vertices, lambda v: v["y"])),
    }


def ring_twice_area(r: Column) -> Column:
    """Twice the signed shoelace area of a vertex run (closed or not)."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(r) - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc
        + F.when(i < F.size(r), r[i - 1]["x"] * r[i]["y"] - r[i]["x"] * r[i - 1]["y"]).otherwise(F.lit(0.0)),
    )


def _ring_moments(r: Column) -> Column:
    """struct(a2 = twice signed area, mx6, my6) for a closed ring."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(r) - 1, F.lit(1))),
        F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, i: F.when(
            i < F.size(r),
            F.struct(
                (acc["a2"] + (r[i - 1]["x"] * r[i]["y"] - r[i]["x"] * r[i - 1]["y"])).alias("a2"),
                (
                    acc["mx"]
                    + (r[i - 1]["x"] + r[i]["x"]) * (r[i - 1]["x"] * r[i]["y"] - r[i]["x"] * r[i - 1]["y"])
                ).alias("mx"),
                (
                    acc["my"]
                    + (r[i - 1]["y"] + r[i]["y"]) * (r[i - 1]["x"] * r[i]["y"] - r[i]["x"] * r[i - 1]["y"])
                ).alias("my"),
            ),
        ).otherwise(acc),
    )


def polygon_area(parts: Column) -> Column:
    """Planar area: each shell's absolute shoelace area minus its holes'."""
    return F.aggregate(
        parts,
        F.lit(0.0),
        lambda acc, p: acc
        + F.aggregate(
            F.transform(p, lambda r, j: F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.abs(ring_twice_area(r))),
            F.lit(0.0),
            lambda a, v: a + v,
        )
        / 2.0,
    )


def with_centroid(df: DataFrame, parts: str = "parts", cx: str = "cx", cy: str = "cy") -> DataFrame:
    """Area centroid: shells count positive, holes negative whatever their
    orientation, parts weigh by area. A shape of zero area falls back to the
    mean of its vertices."""
    m = "_ring_moments"
    df = df.withColumn(
        m,
        F.flatten(
            F.transform(
                F.col(parts),
                lambda p: F.transform(
                    p,
                    lambda r, j: F.struct(
                        F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("w"),
                        _ring_moments(r).alias("m"),
                    ),
                ),
            )
        ),
    )
    tot = F.aggregate(
        F.col(m),
        F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, q: F.struct(
            (acc["a"] + q["w"] * F.abs(q["m"]["a2"]) / 2.0).alias("a"),
            (acc["mx"] + q["w"] * F.signum(q["m"]["a2"]) * q["m"]["mx"] / 6.0).alias("mx"),
            (acc["my"] + q["w"] * F.signum(q["m"]["a2"]) * q["m"]["my"] / 6.0).alias("my"),
        ),
    )
    df = df.withColumn(m, tot)
    verts = vertices_of(F.col(parts))
    mean_x = F.aggregate(verts, F.lit(0.0), lambda a, v: a + v["x"]) / F.size(verts)
    mean_y = F.aggregate(verts, F.lit(0.0), lambda a, v: a + v["y"]) / F.size(verts)
    nonzero = F.col(m)["a"] != 0
    df = df.withColumn(cx, F.when(nonzero, F.col(m)["mx"] / F.col(m)["a"]).otherwise(mean_x))
    df = df.withColumn(cy, F.when(nonzero, F.col(m)["my"] / F.col(m)["a"]).otherwise(mean_y))
    return df.drop(m)


def with_shape_measures(df: DataFrame, parts: str = "parts") -> DataFrame:
    """Adds part_count, ring_count, vertex_count, area and the bounding box."""
    p = F.col(parts)
    df = df.withColumn("part_count", F.size(p)).withColumn("ring_count", ring_count(p))
    df = df.withColumn("vertex_count", vertex_count(p)).withColumn("area", polygon_area(p))
    for k, v in bbox_cols(vertices_of(p)).items():
        df = df.withColumn(k, v)
    return df


def edges_of(parts: Column) -> Column:
    """All ring edges as ``array<struct<x1, y1, x2, y2>>`` (for predicates)."""
    return F.flatten(
        F.transform(
            F.flatten(parts),
            lambda r: F.transform(
                F.sequence(F.lit(0), F.size(r) - 2),
                lambda i: F.struct(
                    r[i]["x"].alias("x1"), r[i]["y"].alias("y1"), r[i + 1]["x"].alias("x2"), r[i + 1]["y"].alias("y2")
                ),
            ),
        )
    )


def line_edges(vertices: Column) -> Column:
    """Segments of an open vertex run."""

    def segments(v: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(v) - 2),
            lambda i: F.struct(v[i]["x"].alias("x1"), v[i]["y"].alias("y1"), v[i + 1]["x"].alias("x2"), v[i + 1]["y"].alias("y2")),
        )

    return let(vertices, segments)


def line_length(vertices: Column) -> Column:
    return F.aggregate(
        line_edges(vertices),
        F.lit(0.0),
        lambda acc, e: acc + F.sqrt((e["x2"] - e["x1"]) * (e["x2"] - e["x1"]) + (e["y2"] - e["y1"]) * (e["y2"] - e["y1"])),
    )


def rectangle_ring(xmin, ymin, xmax, ymax) -> Column:
    """Closed rectangle ring (xmin ymin, xmin ymax, xmax ymax, xmax ymin, xmin ymin)."""
    c = [F.col(v) if isinstance(v, str) else v for v in (xmin, ymin, xmax, ymax)]

    def pt(x, y):
        return F.struct(x.alias("x"), y.alias("y"))

    return F.array(pt(c[0], c[1]), pt(c[0], c[3]), pt(c[2], c[3]), pt(c[2], c[1]), pt(c[0], c[1]))


def normalised_box(x1, y1, x2, y2) -> dict[str, Column]:
    """Two opposite corners in any order to xmin, ymin, xmax, ymax."""
    x1, y1, x2, y2 = (F.col(v) if isinstance(v, str) else v for v in (x1, y1, x2, y2))
    return {"xmin": F.least(x1, x2), "ymin": F.least(y1, y2), "xmax": F.greatest(x1, x2), "ymax": F.greatest(y1, y2)}


def number_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double (Java's repr), no '.0' loss."""
    return c.cast("string")


def polygon_wkt(kind: Column, parts: Column) -> Column:
    """Canonical WKT: upper-case keyword, 'x y' vertices joined by ', '."""

    def ring_txt(r):
        pairs = F.transform(r, lambda v: F.concat_ws(" ", number_text(v["x"]), number_text(v["y"])))
        return F.concat(F.lit("("), F.array_join(pairs, ", "), F.lit(")"))

    def poly_txt(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_txt), ", "), F.lit(")"))

    return F.when(kind == "POLYGON", F.concat(F.lit("POLYGON "), poly_txt(parts[0]))).when(
        kind == "MULTIPOLYGON",
        F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(parts, poly_txt), ", "), F.lit(")")),
    )
