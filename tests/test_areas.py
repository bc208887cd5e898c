import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tessella.operators import borders
from tessella.plans import areas
from tessella.sources import layers as L
from tests import brute


def shapes(sf_dir, *columns):
    return [(r, p) for r in brute.table(sf_dir, "counties").itertuples() if (p := brute.parse_wkt(r.wkt))]


def clip(ring, box):
    """The ring cut off at each side of the box in turn."""
    for axis, bound, keep in ((0, box[0], 1), (1, box[1], 1), (0, box[2], -1), (1, box[3], -1)):
        out = []
        for a, b in zip(ring, ring[1:] + ring[:1]):
            a_in, b_in = keep * (a[axis] - bound) >= 0, keep * (b[axis] - bound) >= 0
            if a_in:
                out.append(a)
            if a_in != b_in:
                t = (bound - a[axis]) / (b[axis] - a[axis])
                out.append(tuple(bound if i == axis else a[i] + t * (b[i] - a[i]) for i in (0, 1)))
        ring = out
    return abs(brute.ring_area2([*ring, ring[0]])) / 2 if ring else 0.0


def test_zip_shares_equal_clipped_polygons(spark, data_root):
    sf = f"{data_root}/sf0.01"
    counties, want = shapes(sf), {}
    for z in brute.table(sf, "zip_boxes").dropna().drop_duplicates("zcta").itertuples():
        box = min(z.x1, z.x2), min(z.y1, z.y2), max(z.x1, z.x2), max(z.y1, z.y2)
        size = (box[2] - box[0]) * (box[3] - box[1])
        for c, parts in counties if size else ():
            common = sum(clip(r[:-1], box) * (1 if i == 0 else -1) for p in parts for i, r in enumerate(p))
            if common / size > 1e-6:
                want[z.zcta, c.geoid] = common
    got = {(r.zcta, r.geoid): r.overlap_area for r in areas.zip_county_crosswalk(spark, sf).collect()}
    assert got == pytest.approx(want, rel=1e-6, abs=1e-12) and len(got) > 20


def test_merged_states_keep_area_and_lose_shared_borders(spark, data_root):
    sf = f"{data_root}/sf0.01"
    states = defaultdict(list)
    for c, parts in shapes(sf):
        states[c.statefp].append(parts)
    got = {r.statefp: r for r in areas.state_outlines(spark, sf).collect()}
    assert got.keys() == states.keys()
    for state, counties in states.items():
        r, edges = got[state], defaultdict(int)
        for e in (e for parts in counties for e in brute.edges(parts)):
            edges[frozenset([e[:2], e[2:]])] += 1
        length = sum(math.dist(*e) for e, n in edges.items() if n == 1)
        outline = brute.parse_wkt(r.outline_wkt)
        again = sum(math.dist(e[:2], e[2:]) for e in brute.edges(outline))
        assert (r.counties, r.area, r.boundary_length) == (len(counties), pytest.approx(sum(map(brute.area, counties))), pytest.approx(length))
        assert (r.parts, brute.area(outline), again) == (len(outline), pytest.approx(r.area), pytest.approx(length))


def squares(spark, *rows):
    ring = lambda x, y, w, h: [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]
    rows = [(k, [[ring(*map(float, b))] for b in boxes]) for k, *boxes in rows]
    return spark.createDataFrame(rows, "k string, parts array<array<array<struct<x:double,y:double>>>>")


def test_outlines_of_areas_that_touch_in_points_or_halves_of_edges(spark):
    around = [(0, 0, 3, 1), (0, 2, 3, 1), (0, 1, 1, 1), (2, 1, 1, 1)]
    rows = [("point", (0, 0, 1, 1)), ("point", (1, 1, 1, 1)), ("half", (0, 0, 2, 2)), ("half", (2, 1, 2, 2)), *(("ring", b) for b in around)]
    got = {r.k: (len(r.parts), [len(p) for p in r.parts], r.area, r.boundary_length) for r in borders.merged_outlines(squares(spark, *rows), "k").collect()}
    assert got == {"point": (2, [1, 1], 2.0, 8.0), "half": (1, [1], 8.0, 14.0), "ring": (1, [2], 8.0, 16.0)}
    apart = squares(spark, ("a", (0, 0, 2, 2)), ("b", (2, 1, 2, 2)), ("c", (4, 3, 1, 1)), ("d", (2, 0, 1, 1)))
    assert sorted(map(tuple, borders.neighbours(apart, "k").collect())) == [("a", "b"), ("a", "d"), ("b", "a"), ("b", "d"), ("d", "a"), ("d", "b")]


def great_circle(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_road_lengths_equal_a_walk_in_small_steps(spark, data_root):
    sf = f"{data_root}/sf0.001"
    roads = [(r.mtfcc, [(v.x, v.y) for v in r.vertices]) for r in L.road_lines(L.read_table(spark, sf, "roads"), "mtfcc").collect()]
    want = defaultdict(float)
    for county, parts in shapes(sf):
        edges = brute.edges(parts)
        for kind, line in roads:
            for a, b in zip(line, line[1:]):
                steps = 40
                inside = sum(any(brute.pip(a[0] + (i + 0.5) / steps * (b[0] - a[0]), a[1] + (i + 0.5) / steps * (b[1] - a[1]), edges)) for i in range(steps))
                want[county.geoid, kind] += great_circle(a, b) * inside / steps
    got = {(r.geoid, r.mtfcc): r.length_km for r in areas.county_road_length(spark, sf).collect()}
    assert got == pytest.approx({k: v for k, v in want.items() if v}, rel=0.03, abs=0.5) and got


def test_a_road_on_a_border_counts_on_both_sides(spark):
    box = lambda x: [(x, 0.0, x + 1, 0.0), (x + 1, 0.0, x + 1, 1.0), (x + 1, 1.0, x, 1.0), (x, 1.0, x, 0.0)]
    rows = [(k, x, 0.0, x + 1, 1.0, box(x)) for k, x in (("a", 0.0), ("b", 1.0))]
    two = spark.createDataFrame(rows, "k string, xmin double, ymin double, xmax double, ymax double, edges array<struct<x1:double,y1:double,x2:double,y2:double>>")
    lines = {1: [(1.0, -0.5), (1.0, 0.5)], 2: [(0.5, 0.5), (1.5, 0.5)], 3: [(0.5, 0.5), (0.7, 0.5), (0.7, 0.5), (0.7, 0.6)], 4: [(-1.0, 1.0), (0.0, 1.0)]}
    got = borders.lengths_in_shapes(spark.createDataFrame(list(lines.items()), "id int, vertices array<struct<x:double,y:double>>"), two, ["id"], "k")
    half = great_circle((1.0, 0.0), (1.0, 0.5))
    across = great_circle((0.5, 0.5), (1.0, 0.5))
    want = {(1, "a"): half, (1, "b"): half, (2, "a"): across, (2, "b"): across, (3, "a"): great_circle(*lines[3][:2]) + great_circle(*lines[3][2:])}
    assert {(r.id, r.k): r.km for r in got.collect()} == pytest.approx(want)


def test_segments_far_from_a_border_are_measured_together(monkeypatch):
    calls = []
    measure = borders.great_circle_km
    monkeypatch.setattr(borders, "great_circle_km", lambda *ends: calls.append(1) or measure(*ends))
    square = np.array([(0.0, 0.0, 9.0, 0.0), (9.0, 0.0, 9.0, 9.0), (9.0, 9.0, 0.0, 9.0), (0.0, 9.0, 0.0, 0.0)])
    line = np.column_stack([np.linspace(1, 10, 901), np.full(901, 5.0)])
    want = sum(great_circle(a, b) for a, b in zip(line[:800].tolist(), line[1:801].tolist()))
    assert borders.length_inside(line, square) == pytest.approx(want) and len(calls) < 10


def test_density_of_neighbours(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = {r.geoid: r for r in areas.county_place_autocorrelation(spark, sf).collect()}
    owners = defaultdict(set)
    for c, parts in shapes(sf):
        for e in brute.edges(parts):
            owners[frozenset([e[:2], e[2:]])].add(c.geoid)
    near = defaultdict(set)
    for both in owners.values():
        for g in both:
            near[g] |= both - {g}
    assert sum(r.z for r in got.values()) == pytest.approx(0, abs=1e-9) and sum(r.z**2 for r in got.values()) == pytest.approx(len(got))
    for g, r in got.items():
        assert r.neighbours == len(near[g])
        if near[g]:
            lag = sum(got[o].z for o in near[g]) / len(near[g])
            assert (r.lag, r.local_i) == (pytest.approx(lag), pytest.approx(r.z * lag))
