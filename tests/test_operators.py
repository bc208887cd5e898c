"""Operators on small rows built here, including awkward ones: points on
edges and vertices, in holes, repeated rows, zero-area shapes, pairs exactly
at the radius, kNN ties. Cell joins must equal brute force at any cell size."""

import math
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessella.functions import geometry as G
from tessella.operators import join as J
from tessella.operators import stats as S
from tests import brute as B

# Made-up shapes: a square with a square hole, a concave L, a two-part
# multipolygon, a zero-area sliver and a triangle, written with mixed case and
# spacing.
SHAPES = [
    (1, "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"),
    (2, "polygon((5 0,5 3,6 3,6 1,8 1,8 0,5 0))"),
    (3, "MULTIPOLYGON (((10 10, 10 12, 12 12, 12 10, 10 10)), ((13 10, 13 11, 14 11, 14 10, 13 10)))"),
    (4, "POLYGON ((20 20, 22 22, 20 20, 20 20))"),
    (5, "POLYGON  ( ( -2 -2 , -1 -2 , -2 -1 , -2 -2 ) )"),
]

# Made-up points: interior, hole, edge, vertex, outside, repeated, negative.
POINTS = [
    (1, 0.5, 0.5), (2, 2.0, 2.0), (3, 0.0, 2.0), (4, 4.0, 4.0), (5, 1.0, 2.0), (6, 5.5, 2.5),
    (7, 7.0, 2.0), (8, 11.0, 11.0), (9, 12.5, 11.0), (10, 13.5, 10.5), (11, 21.0, 21.0),
    (12, -1.9, -1.9), (13, -1.5, -1.5), (14, 0.5, 0.5), (15, 6.0, 1.0), (16, 100.0, 100.0),
]


@pytest.fixture(scope="module")
def shapes(spark):
    df = spark.createDataFrame(SHAPES, "sid long, wkt string")
    df = G.with_polygon_wkt(df, "wkt").where(F.col("error").isNull())
    for k, v in G.bbox_cols(G.vertices_of(F.col("parts"))).items():
        df = df.withColumn(k, v)
    return df.withColumn("edges", G.edges_of(F.col("parts"))).select("sid", "xmin", "ymin", "xmax", "ymax", "edges").persist()


def brute_pairs(points, predicate):
    out = Counter()
    for sid, wkt in SHAPES:
        parts = B.parse_wkt(wkt)
        if not parts:
            continue
        es = B.edges(parts)
        for pid, x, y in points:
            inside, on = B.pip(x, y, es)
            if (predicate == "covers" and (inside or on)) or (predicate == "contains" and inside and not on):
                out[(pid, sid)] += 1
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cell=st.sampled_from([0.3, 1.0, 2.5, 7.0, 40.0]), predicate=st.sampled_from(["covers", "contains"]))
def test_point_join_equals_brute_force(spark, shapes, cell, predicate):
    pts = spark.createDataFrame(POINTS, "pid long, x double, y double")
    got = Counter((r.pid, r.sid) for r in J.join_points_to_shapes(pts, shapes, "sid", predicate=predicate, cell_size=cell).collect())
    assert got == brute_pairs(POINTS, predicate)


def test_edge_vertex_and_hole_cases(spark, shapes):
    pts = spark.createDataFrame(POINTS, "pid long, x double, y double")
    cover = {(r.pid, r.sid) for r in J.join_points_to_shapes(pts, shapes, "sid", cell_size=1.0).collect()}
    contain = {(r.pid, r.sid) for r in J.join_points_to_shapes(pts, shapes, "sid", predicate="contains", cell_size=1.0).collect()}
    assert (3, 1) in cover and (3, 1) not in contain  # on the outer edge
    assert (4, 1) in cover and (4, 1) not in contain  # on a vertex
    assert (5, 1) in cover and (5, 1) not in contain  # on the hole's edge
    assert (2, 1) not in cover  # inside the hole
    assert (7, 2) not in cover  # in the L's notch
    assert (10, 3) in contain  # second part of the multipolygon
    assert (1, 1) in contain and (14, 1) in contain  # repeated rows both kept


def test_zero_area_and_bad_wkt_are_refused(spark):
    rows = [
        (1, "POLYGON ((0 0, 0 1, 1 1, 1 0))"),  # open ring
        (2, "POLYGON EMPTY"),
        (3, None),
        (4, "POLYGON ((0 0, 0 1, 1 1, 1 0, 0 0)"),  # cut short
        (5, "POLYGON ((0 0, 1 1, 0 0))"),  # too few vertices
        (6, "POLYGON ((0 0, 0 x, 1 1, 0 0))"),
        (7, "MultiPolygon(((0 0,0 1,1 1,0 0)),((2 2,2 3,3 3,2 2)))"),
    ]
    df = G.with_polygon_wkt(spark.createDataFrame(rows, "id int, wkt string"), "wkt")
    got = {r.id: r.error for r in df.collect()}
    assert got == {1: "open ring", 2: "empty", 3: "null", 4: "malformed", 5: "too few vertices", 6: "malformed", 7: None}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pts=st.lists(st.tuples(st.integers(-8, 8), st.integers(-8, 8)), min_size=1, max_size=25),
    radius=st.sampled_from([1.0, 2.0, 3.5]),
    strict=st.booleans(),
)
def test_distance_join_equals_brute_force(spark, pts, radius, strict):
    # Integer coordinates put many pairs exactly at the radius.
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    c = spark.createDataFrame(rows, "cid long, cx double, cy double")
    p = spark.createDataFrame(rows, "pid long, x double, y double")
    got = Counter((r.cid, r.pid) for r in J.distance_join(c, p, radius, strict=strict).collect())
    want = Counter()
    for i, a, b in rows:
        for j, x, y in rows:
            d = math.sqrt((a - x) ** 2 + (b - y) ** 2)
            if d < radius or (not strict and d == radius):
                want[(i, j)] += 1
    assert got == want


def test_box_pairs_keep_each_pair_once(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0, 5.0, 5.0), (2, 0.0, 0.0, 5.0, 5.0)], "a long, l_xmin double, l_ymin double, l_xmax double, l_ymax double")
    right = spark.createDataFrame([(7, 4.0, 4.0, 9.0, 9.0), (8, 5.0, 5.0, 6.0, 6.0), (9, 6.0, 6.0, 7.0, 7.0)], "b long, r_xmin double, r_ymin double, r_xmax double, r_ymax double")
    for cell in (0.5, 1.0, 3.0):
        got = Counter((r.a, r.b) for r in J.box_pairs(left, right, cell, broadcast_right=True).collect())
        assert got == Counter({(1, 7): 1, (2, 7): 1, (1, 8): 1, (2, 8): 1})


def test_box_pairs_of_very_unequal_boxes(spark):
    """A country-wide rectangle, city blocks and points: every overlap once, without a key per small cell."""
    rng = random.Random(5)
    boxes = [(0, -120.0, 25.0, -65.0, 49.0), (1, -75.0, 40.0, -73.0, 41.0), (2, -74.0, 40.5, -74.0, 40.5)]
    for i in range(3, 60):
        x, y, w = rng.uniform(-74.3, -73.7), rng.uniform(40.4, 40.9), rng.choice([0.0, 0.01, 0.3, 5.0])
        boxes.append((i, x, y, x + w, y + w / 2))
    left = spark.createDataFrame(boxes, "a long, l_xmin double, l_ymin double, l_xmax double, l_ymax double")
    right = spark.createDataFrame(boxes[::2] + boxes[:1], "b long, r_xmin double, r_ymin double, r_xmax double, r_ymax double")
    want = Counter((a, b) for a, ax, ay, aX, aY in boxes for b, bx, by, bX, bY in boxes[::2] + boxes[:1] if ax <= bX and bx <= aX and ay <= bY and by <= aY)
    for small in (True, False):
        assert Counter((r.a, r.b) for r in J.box_pairs(left, right, 0.01, broadcast_right=small).collect()) == want


def test_delimited_readers_and_policies(spark, tmp_path):
    from tessella.sources import delimited as D

    # Made-up feed lines: runs of different lengths, one bad token, one open ring.
    lines = [
        "1,0,0,0,2,2,2,2,0,0,0",
        "2,5,5,6,5,6,6,5,6",
        "3,0,0,1,x,1,1,0,0",
        "4,0,0,0,1,1,1,0,0,0,0,0,3,3,3,3,0,0,0",
    ]
    path = tmp_path / "runs.txt"
    path.write_text("\n".join(lines) + "\n")
    fields = D.read_fields(spark, str(path), ",")
    polys = {r.id: r for r in D.polygons_from_run(fields, 1, None, {"id": 0}, policy="null").collect()}
    assert polys["1"].error is None and (polys["1"].xmax, polys["1"].ymax) == (2.0, 2.0)
    assert polys["2"].error == "open ring" and polys["3"].error == "unreadable run"
    assert polys["4"].error is None and polys["4"].xmax == 3.0
    assert {r.id for r in D.polygons_from_run(fields, 1, None, {"id": 0}, policy="skip").collect()} == {"1", "4"}
    with pytest.raises(ValueError):
        D.polygons_from_run(fields, 1, None, {"id": 0}, policy="fail")
    lines_ = {r.id: r for r in D.linestrings_from_run(fields, 1, None, {"id": 0}).collect()}
    assert set(lines_) == {"1", "2", "4"} and len(lines_["4"].vertices) == 9

    csv = tmp_path / "pts.csv"
    csv.write_text("a, 1.5 ,2\nb,NaN,3\nc,-4,+5.25\n")
    pts = D.points_from_columns(D.read_delimited(spark, str(csv)), "_c1", "_c2", carry=["_c0"]).collect()
    assert sorted((r._c0, r.x, r.y) for r in pts) == [("a", 1.5, 2.0), ("c", -4.0, 5.25)]


def test_as_layer_checks_the_geometry_column(spark, shapes):
    from tessella.sources.layers import as_layer

    df = spark.createDataFrame([(1, "POLYGON ((0 0, 0 1, 1 1, 0 0))")], "id int, wkt string")
    parsed = G.with_polygon_wkt(df, "wkt").select("id", F.col("parts").alias("geom"))
    layer = as_layer(parsed, "geom", key="id").first()
    assert (layer.xmin, layer.ymax) == (0.0, 1.0) and len(layer.edges) == 3
    with pytest.raises(TypeError):
        as_layer(df, "wkt")


def test_rectangle_reader_refuses_missing_ordinates(spark, tmp_path):
    from tessella.sources import delimited as D

    # Made-up rows: corners in any order, one missing ordinate.
    csv = tmp_path / "boxes.csv"
    csv.write_text("a,3,1,1,4\nb,,1,2,2\nc,0,0,0,5\n")
    got = {r._c0: (r.xmin, r.ymin, r.xmax, r.ymax) for r in D.rectangles_from_columns(D.read_delimited(spark, str(csv)), ("_c1", "_c2", "_c3", "_c4"), carry=["_c0"]).collect()}
    assert got == {"a": (1.0, 1.0, 3.0, 4.0), "c": (0.0, 0.0, 0.0, 5.0)}


def _golden_points(spark):
    # Points i+0.1, i+100.1 for i = 1..1000, built from decimal text.
    return spark.createDataFrame([(i, float(f"{i}.1"), float(f"{i + 100}.1")) for i in range(1, 1001)], "pid long, x double, y double")


def test_golden_containment_join(spark):
    # Envelopes (i+0.01, i+100.01, i+0.5, i+100.5); those inside the box
    # (1, 101, 501, 601) paired with the points strictly inside them.
    env = spark.createDataFrame(
        [(i, float(f"{i}.01"), float(f"{i + 100}.01"), float(f"{i}.5"), float(f"{i + 100}.5")) for i in range(1, 1001)],
        "eid long, xmin double, ymin double, xmax double, ymax double",
    )
    inside = env.where((F.col("xmin") >= 1) & (F.col("ymin") >= 101) & (F.col("xmax") <= 501) & (F.col("ymax") <= 601))
    assert J.join_points_to_boxes(_golden_points(spark), inside, strict=True).count() == 500


def test_golden_distance_self_join(spark):
    pts = _golden_points(spark)
    centres = pts.select(F.col("pid").alias("cid"), F.col("x").alias("cx"), F.col("y").alias("cy"))
    assert J.distance_join(centres, pts, 2.0, strict=True).count() == 2998


def test_golden_envelope(spark):
    pts = _golden_points(spark)
    s = pts.agg(F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax"))
    wkt = s.select(G.polygon_wkt(F.lit("POLYGON"), F.array(F.array(G.rectangle_ring("xmin", "ymin", "xmax", "ymax"))))).first()[0]
    assert wkt == "POLYGON ((1.1 101.1, 1.1 1100.1, 1000.1 1100.1, 1000.1 101.1, 1.1 101.1))"


def test_sorted_lists_split_a_hot_group(spark):
    import random

    from tessella.operators.groups import sorted_lists

    rnd = random.Random(7)
    hot = [rnd.randrange(100000) for _ in range(6000)] + [42, 42]
    rows = [(1, v) for v in hot] + [(2, 5), (2, 3), (3, 9)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: list(r.vs) for r in sorted_lists(df, "k", "v", "vs", partitions=8).collect()}
    assert got == {1: sorted(hot), 2: [3, 5], 3: [9]}
    ranged = df.repartitionByRange(8, "k", "v").where(F.col("k") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert ranged > 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sampled_pairs_keep_their_error_bound(spark, seed):
    """Centres on a lattice, events spread evenly and a fifth of them in one hot place."""
    centres = spark.range(400).selectExpr("cast(id % 20 as double) AS cx", "cast(id div 20 as double) AS cy")
    spread = "if(id % 5 = 0, 7.05D, (xxhash64(id{}) & 1048575) / 1048576D * 19)"
    events = spark.range(400_000).selectExpr(f"{spread.format('')} AS x", f"{spread.format(', 1')} AS y").persist()
    rs = S.radii(0.4)
    exact = [r.pairs for r in S.cross_pair_counts(spark, centres, events, rs).orderBy("step").collect()]
    got = S.sampled_pair_counts(centres, events, 400_000, rs, seed=seed)
    shares = [share for _, share in got]
    assert all(abs(found - pairs) <= 0.04 * pairs for (found, _), pairs in zip(got, exact) if pairs >= 1000)
    assert shares == sorted(shares, reverse=True) and shares[-1] < 0.5
    events.unpersist()
