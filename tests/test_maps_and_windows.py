"""Map, file-sink and window jobs against plain Python recomputations."""

import math
import os
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from tessella.operators import raster as R
from tessella.plans import joins, loading, maps, queries
from tessella.sinks.vector import write_svg
from tests import brute as B

SVG = "{http://www.w3.org/2000/svg}"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _half_up(v):
    return math.floor(v + 0.5)


def test_pixel_overlay(spark, small):
    counts = {(r.px, r.py): r.n for r in maps.pickup_pixel_counts(spark, small).collect()}
    front = {(r.px, r.py) for r in maps.landmark_pixels(spark, small).collect()}
    mx = max(counts.values())
    want = {}
    for k in set(counts) | front:
        if k in counts and k not in front:
            want[k] = (255 << 24) | (_half_up(255 * counts[k] / mx) << 16)
        elif k in front and k not in counts:
            want[k] = (128 << 24) | (255 << 8)
        else:
            af, ab = 128 / 255, 1.0
            oa = af + ab * (1 - af)
            red = _half_up(255 * counts[k] / mx)
            r = _half_up((0 * af + red * ab * (1 - af)) / oa)
            g = _half_up((255 * af + 0 * ab * (1 - af)) / oa)
            want[k] = (_half_up(255 * oa) << 24) | (r << 16) | (g << 8)
    got = {(r.px, r.py): r.argb for r in maps.pixel_overlay(spark, small).collect()}
    assert got == want


def test_heat_map_smoothing(spark, small):
    pix = Counter((r.px, r.py) for r in maps._zip_fill_pixels(spark, small, maps.US_GRID).collect())
    kernel = R.binomial_kernel(2)
    want = Counter()
    for (x, y), n in pix.items():
        for dx, dy, k in kernel:
            if 0 <= x + dx < 1000 and 0 <= y + dy < 600:
                want[(x + dx, y + dy)] += n * k
    got = {(r.px, r.py): r.weight for r in maps.zip_heat_map_pixels(spark, small).collect()}
    assert got == {k: float(v) for k, v in want.items()}


def _drawn(path):
    """Ids of the elements that an SVG document shows, part by part."""
    parts = [image.get("href") for image in ET.parse(path).getroot().findall(f"{SVG}image")]
    return [e.get("id") for part in parts for e in ET.parse(os.path.join(os.path.dirname(path), part)).getroot().findall(f"{SVG}path")]


def test_svg_maps_show_every_road_whole_and_by_tile(spark, small, tmp_path):
    files = {r.name: r for r in maps.write_svg_files(spark, small, out_dir=str(tmp_path)).collect()}
    assert all(os.path.getsize(r.path) == r.bytes for r in files.values())
    roads = loading.roads_outline_load(spark, small).collect()
    assert sorted(_drawn(files["roads.svg"].path)) == sorted(f"road-{r.road_id}" for r in roads)
    tiled = maps.vector_map_svg(spark, small).collect()
    for x in range(4):
        for y in range(4):
            assert sorted(_drawn(files[f"roads-{x}-{y}.svg"].path)) == sorted(f"road-{r.road_id}" for r in tiled if (r.tile_x, r.tile_y) == (x, y))


def test_svg_documents_in_parts(spark, tmp_path):
    shapes = spark.range(200).selectExpr("id", "if(id % 4 = 0, 'a', 'b') AS document", """if(id = 7, null, concat('<path id="', id, '"/>')) AS element""")
    files = {r.name: r.path for r in write_svg(shapes, "id", {n: (0, 0, 9, 9) for n in "abc"}, str(tmp_path), part_bytes=100).collect()}
    assert _drawn(files["a.svg"]) == [str(i) for i in range(0, 200, 4)]
    assert _drawn(files["b.svg"]) == [str(i) for i in range(200) if i % 4 and i != 7]
    assert _drawn(files["c.svg"]) == [] and max(os.path.getsize(p) for n, p in files.items() if "part" in n) < 300


def test_pixels_coloured_by_weight(spark, small):
    counts = {(r.px, r.py): r.n for r in maps.pickup_pixel_counts(spark, small).collect()}
    green = {k: _half_up(255 * (1 - n / max(counts.values()))) for k, n in counts.items()}
    assert {(r.px, r.py): r.argb for r in maps.color_ramp(spark, small).collect()} == {k: 0xFFFF0000 | g << 8 for k, g in green.items()}


def _us_pixel(x, y):
    x0, y0, x1, y1 = maps.L.US_BOUNDS
    return min(999, math.floor((x - x0) / maps.US_GRID.span_x * 1000)), min(599, math.floor((y - y0) / maps.US_GRID.span_y * 600))


def test_zip_choropleth_fills_by_pickups(spark, small, tmp_path):
    counts, fills = {r.zcta: r.pickups for r in joins.zip_pickup_counts(spark, small).collect()}, {}
    for z in B.table(small, "zip_boxes").dropna(subset=["x1", "y1", "x2", "y2"]).itertuples():
        if z.zcta in counts:
            (a, b), (c, d) = _us_pixel(min(z.x1, z.x2), min(z.y1, z.y2)), _us_pixel(max(z.x1, z.x2), max(z.y1, z.y2))
            for at in ((x, y) for x in range(a, c + 1) for y in range(b, d + 1)):
                fills[at] = max(fills.get(at, 0), counts[z.zcta])
    got = {(r.px, r.py): r.argb for r in maps.zip_choropleth(spark, small, out_dir=str(tmp_path)).collect()}
    for at, argb in got.items():
        red = math.ceil(255 * fills[at] / max(fills.values())) if at in fills else 0
        # Fills cover 200 / 255 of a black outline where there is one.
        assert argb in ({200 << 24 | red << 16, 255 << 24 | _half_up(red * 200 / 255) << 16} if at in fills else {255 << 24})
    assert fills.keys() <= got.keys() and fills


def test_window_jobs(spark, odd):
    lm = B.landmarks(odd)
    want = {r.landmark_id for r, p in lm if all(-74.00 <= x <= -73.95 and 40.70 <= y <= 40.80 for part in p for ring in part for x, y in ring)}
    assert {r.landmark_id for r in queries.landmarks_in_window(spark, odd).collect()} == want
    counties = {r.geoid for r in B.table(odd, "counties").itertuples(index=False) if B.parse_wkt(r.wkt)}
    assert {r.geoid for r in queries.county_world_range(spark, odd).collect()} == counties
    swath = queries.swath_range_query(spark, odd).collect()
    allpts = loading.swath_to_points(spark, odd).collect()
    assert sorted(tuple(r) for r in swath) == sorted(tuple(r) for r in allpts if -90.01 <= r.lon <= -80.01 and 30.01 <= r.lat <= 40.01)


def test_road_vertices_and_zip_rings(spark, odd):
    want = {}
    for r in B.table(odd, "roads").drop_duplicates("road_id").itertuples(index=False):
        toks = [t.strip() for t in r.path.split(",")]
        if len(toks) % 2 == 0 and all(B.DEC.fullmatch(t) for t in toks):
            for k in range(len(toks) // 2):
                want[(r.road_id, k)] = (r.mtfcc, float(toks[2 * k]), float(toks[2 * k + 1]))
    got = {(r.road_id, r.vertex_index): (r.mtfcc, r.x, r.y) for r in loading.road_vertices(spark, odd).collect()}
    assert got == want
    rings = Counter()
    for z in B.table(odd, "zip_boxes").dropna(subset=["x1", "y1", "x2", "y2"]).itertuples(index=False):
        x0, x1, y0, y1 = min(z.x1, z.x2), max(z.x1, z.x2), min(z.y1, z.y2), max(z.y1, z.y2)
        rings[(z.zcta, ((x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)))] += 1
    got = Counter((r.zcta, tuple((v.x, v.y) for v in r.ring)) for r in loading.zip_envelope_rings(spark, odd).collect())
    assert got == rings
