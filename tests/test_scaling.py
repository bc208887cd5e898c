"""Work that must not grow faster than its input."""

import math
import re
import time

from pyspark.sql import functions as F

from tessella.functions.geometry import edges_of
from tessella.operators.counts import count_points_in_boxes
from tessella.operators.covers import covering_shapes
from tessella.operators.groups import sorted_lists
from tessella.operators.join import clear_stretch, join_points_to_shapes, shape_strips
from tessella.plans import joins, maps
from tessella.sources import layers as L
from tessella.streaming.merge import latest_version
from tests.test_plans import plan


def test_long_outline_is_read_once(spark):
    n = 20_000
    ring = [(math.cos(2 * math.pi * i / n), math.sin(2 * math.pi * i / n)) for i in range(n)]
    text = ",".join(f"{x:.9f},{y:.9f}" for x, y in [*ring, ring[0]])
    start = time.monotonic()
    row = L.road_outlines(spark.createDataFrame([(1, text)], "road_id long, outline string")).select(F.size("edges"), "xmin").first()
    assert tuple(row) == (n, -1.0)
    assert time.monotonic() - start < 20


def test_strips_of_a_slanting_shape_are_narrow(spark):
    up = [(i / 100, i / 100) for i in range(101)]
    ring = [*up, *((x + 0.01, y) for x, y in reversed(up)), up[0]]
    shape = spark.createDataFrame([(1, 0.0, 0.0, 1.01, 1.0, [[[{"x": x, "y": y} for x, y in ring]]])], "id long, xmin double, ymin double, xmax double, ymax double, parts array<array<array<struct<x:double,y:double>>>>")
    widths = [r[0] for r in shape_strips(shape.withColumn("edges", edges_of(F.col("parts"))), "id").select(F.col("xmax") - F.col("xmin")).collect()]
    assert len(widths) > 10 and max(widths) < 0.1


def test_points_well_inside_a_shape_need_no_edges(spark):
    ring = lambda a, b: [{"x": x, "y": y} for x, y in [(a, a), (b, a), (b, b), (a, b), (a, a)]]
    shape = spark.createDataFrame([(1, 0.0, 0.0, 9.0, 9.0, [[ring(0.0, 9.0), ring(1.0, 3.0)]])], "id long, xmin double, ymin double, xmax double, ymax double, parts array<array<array<struct<x:double,y:double>>>>")
    shape = shape.withColumn("edges", edges_of(F.col("parts"))).drop("parts")
    found = shape_strips(shape, "id").select(clear_stretch().alias("c")).select("c.x0", "c.x1").collect()
    assert len(found) == 1 and abs(found[0].x0 - 3) < 1e-9 and abs(found[0].x1 - 9) < 1e-9
    points = spark.range(0, 400).selectExpr("id % 20 / 2D as x", "id div 20 / 2D as y")
    inside = {(r.x, r.y) for r in join_points_to_shapes(points, shape, "id").collect()}
    halves = [i / 2 for i in range(20)]
    assert inside == {(x, y) for x in halves for y in halves if x <= 9 and y <= 9 and not (1 < x < 3 and 1 < y < 3)}


def test_lists_compute_their_pairs_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    pairs = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v")).mapInArrow(count, "k long, v long")
    got = {r.k: r.vs for r in sorted_lists(pairs, "k", "v", "vs").collect()}
    assert got == {k: list(range(k, 100, 3)) for k in range(3)} and seen.value == 100


def test_points_in_boxes_are_counted_without_pairs(spark):
    seen = spark.range(3000).selectExpr("id % 7 as hour", "id % 60 / 4D as x", "id div 60 / 4D as y")
    boxes = spark.range(400).selectExpr("id as box", "id % 20 / 4D as xmin", "id div 20 / 4D as ymin", "id % 20 / 4D + id % 3 as xmax", "id div 20 / 4D + id % 5 as ymax")
    counted = count_points_in_boxes(seen, boxes, "box", "hour", groups=3)
    points, want = seen.collect(), {}
    for b in boxes.collect():
        for p in points:
            if b.xmin <= p.x <= b.xmax and b.ymin <= p.y <= b.ymax:
                want[b.box, p.hour] = want.get((b.box, p.hour), 0) + 1
    assert {(r.box, r.hour): r.n for r in counted.collect()} == want


def test_versions_of_trips_are_sorted_once(spark, data_root):
    trips = L.read_table(spark, f"{data_root}/sf0.001", "trips")
    assert len(re.findall(r"^\(\d+\) Sort\b", plan(latest_version(trips)), re.M)) == 1


def test_a_road_map_reads_the_roads_once(spark, data_root, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    roads = L.read_table(spark, f"{data_root}/sf0.001", "roads")
    monkeypatch.setattr(L, "read_table", lambda *_: roads.mapInArrow(count, roads.schema))
    assert maps.road_scatter_map(spark, "").count() > 0 and seen.value == roads.count()


def test_flows_make_no_row_for_each_end_and_landmark(spark, data_root):
    assert "Join" not in plan(joins.trip_landmark_flows(spark, f"{data_root}/sf0.001"))


def test_lists_of_covering_shapes_equal_the_join(spark):
    ring = lambda a, b: [{"x": x, "y": y} for x, y in [(a, a), (b, a), (b + 1, b), (a, b), (a, a)]]
    rows = [(i, float(i), float(i), i + 4.0, i + 3.0, [[ring(float(i), i + 3.0), ring(i + 1.0, i + 2.0)]]) for i in range(6)]
    shapes = spark.createDataFrame(rows, "id long, xmin double, ymin double, xmax double, ymax double, parts array<array<array<struct<x:double,y:double>>>>")
    shapes = shapes.withColumn("edges", edges_of(F.col("parts"))).drop("parts")
    points = spark.range(900).selectExpr("id % 30 / 3D as x", "id div 30 / 3D as y", "id as spot")
    want = {}
    for r in join_points_to_shapes(points, shapes, "id").collect():
        want.setdefault(r.spot, set()).add(r.id)
    got = covering_shapes(points, shapes, "id", "x", "y", "over", 3).collect()
    assert {r.spot: set(r.over) for r in got} == want and sum(len(r.over) for r in got) == sum(map(len, want.values()))
