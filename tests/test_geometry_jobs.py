"""Geometry jobs against brute-force Python over the same raw tables.

The 'odd' folder holds small tables with nulls, repeated rows, repeated keys,
malformed geometry and dirty coordinate text.
"""

import base64
import math
import os
from collections import Counter, defaultdict

import pytest
from tessella.plans import joins, layout, loading, maps, queries
from tests import brute as B


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def close(a, b, tol=1e-9):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_landmark_pickup_counts(spark, odd):
    pk = B.pickups(odd)
    want = {}
    for r, parts in B.landmarks(odd):
        es = B.edges(parts)
        want[r.landmark_id] = sum(1 for _, x, y in pk if any(B.pip(x, y, es)))
    got = {r.landmark_id: r.pickups for r in joins.landmark_pickup_counts(spark, odd).collect()}
    assert got == want


def test_airport_and_hospital_containment(spark, odd):
    pk = B.pickups(odd)
    lms = B.landmarks(odd)
    airport = [p for r, p in lms if r.landmark_id == joins.AIRPORT_LANDMARK_ID]
    want = Counter()
    if airport:
        es = B.edges(airport[0])
        want = Counter((t, x, y) for t, x, y in pk if B.pip(x, y, es) == (True, False))
    got = Counter(tuple(r) for r in joins.airport_pickups(spark, odd).collect())
    assert got == want and sum(want.values()) > 0
    hosp = Counter()
    for r, parts in lms:
        if r.mtfcc == joins.HOSPITAL_MTFCC:
            es = B.edges(parts)
            hosp.update((r.landmark_id, t) for t, x, y in pk if B.pip(x, y, es) == (True, False))
    assert Counter(tuple(r) for r in joins.hospital_pickup_pairs(spark, odd).collect()) == hosp


def test_landmark_trip_groups(spark, odd):
    pk = B.pickups(odd)
    want = {}
    for r, parts in B.landmarks(odd):
        es = B.edges(parts)
        ids = sorted(t for t, x, y in pk if any(B.pip(x, y, es)))
        if ids:
            want[r.landmark_id] = ids
    got = {r.landmark_id: list(r.trip_ids) for r in joins.landmark_trip_groups(spark, odd).collect()}
    assert got == want


def test_county_place_counts(spark, odd):
    places = B.table(odd, "places")
    want = Counter()
    for r in B.table(odd, "counties").itertuples(index=False):
        parts = B.parse_wkt(r.wkt)
        if not parts:
            continue
        es = B.edges(parts)
        for p in places.itertuples(index=False):
            if p.lon is not None and p.lat is not None and not math.isnan(p.lon) and not math.isnan(p.lat) and any(B.pip(p.lon, p.lat, es)):
                want[(r.geoid, p.category)] += 1
    got = {(r.geoid, r.category): r.places for r in joins.county_place_counts(spark, odd).collect()}
    assert got == dict(want)


def test_landmarks_wkt_load_and_centroids(spark, odd):
    lms = {r.landmark_id: (r, parts) for r, parts in B.landmarks(odd)}
    got = {r.landmark_id: r for r in loading.landmarks_wkt_load(spark, odd).collect()}
    assert set(got) == set(lms)
    for k, (r, parts) in lms.items():
        g = got[k]
        xs = [x for p in parts for ring in p for x, _ in ring]
        ys = [y for p in parts for ring in p for _, y in ring]
        assert g.part_count == len(parts) and g.ring_count == sum(len(p) for p in parts)
        assert g.vertex_count == len(xs) and close(g.area, B.area(parts))
        assert (g.xmin, g.ymin, g.xmax, g.ymax) == (min(xs), min(ys), max(xs), max(ys))
        assert g.fullname == r.fullname
    cents = {r.landmark_id: (r.cx, r.cy) for r in loading.landmark_centroids(spark, odd).collect()}
    for k, (_, parts) in lms.items():
        cx, cy = B.centroid(parts)
        assert close(cents[k][0], cx) and close(cents[k][1], cy)


def test_wkb_matches_wkt(spark, odd):
    wkt = {r.geoid: r for r in loading.county_wkt_load(spark, odd).collect()}
    wkb = {r.geoid: r for r in loading.county_wkb_load(spark, odd).collect()}
    both = set(wkt) & set(wkb)
    assert both
    for g in both:
        a, b = wkt[g], wkb[g]
        assert (a.vertex_count, a.ring_count) == (b.vertex_count, b.ring_count)
        # The WKB holds full-precision doubles; the WKT text is rounded to
        # seven decimals, so the two agree to about 5e-8 degrees.
        for u, v in zip((a.xmin, a.ymin, a.xmax, a.ymax), (b.xmin, b.ymin, b.xmax, b.ymax)):
            assert abs(u - v) <= 1e-7
        assert abs(a.area - b.area) <= 1e-5 * max(1.0, abs(a.area))


def test_geojson_round_trip_equals_wkt_load(spark, odd):
    cols = ["landmark_id", "fullname", "mtfcc", "kind", "vertex_count", "xmin", "ymin", "xmax", "ymax"]
    a = sorted(tuple(r) for r in loading.landmarks_wkt_load(spark, odd).select(*cols).collect())
    b = sorted(tuple(r) for r in loading.landmark_geojson_roundtrip(spark, odd).select(*cols).collect())
    assert a == b


def test_wkt_table_reads_back(spark, odd):
    lms = {r.landmark_id: parts for r, parts in B.landmarks(odd)}
    for r in loading.landmarks_wkt_table(spark, odd).collect():
        assert B.parse_wkt(r.wkt) == lms[r.landmark_id]


def test_landmark_pixels(spark, small):
    got = Counter(tuple(r) for r in maps.landmark_pixels(spark, small).collect())
    want = Counter()
    x0, y0 = -74.26, 40.49
    for r, parts in B.landmarks(small):
        es = B.edges(parts)
        xs = [x for p in parts for ring in p for x, _ in ring]
        ys = [y for p in parts for ring in p for _, y in ring]
        for px in range(max(0, int((min(xs) - x0) / 0.56 * 1000) - 1), min(999, int((max(xs) - x0) / 0.56 * 1000) + 1) + 1):
            for py in range(max(0, int((min(ys) - y0) / 0.43 * 1000) - 1), min(999, int((max(ys) - y0) / 0.43 * 1000) + 1) + 1):
                cx, cy = x0 + (px + 0.5) * 0.56 / 1000, y0 + (py + 0.5) * 0.43 / 1000
                if any(B.pip(cx, cy, es)):
                    want[(r.landmark_id, px, py)] += 1
    assert got == want


def test_swapped_axes_twice_is_identity(spark, odd):
    from tessella.sources.custom import map_points, swap_axes

    p = loading.pickups_swapped_axes(spark, odd)
    twice = map_points(p, swap_axes)
    orig = loading.pickup_points(spark, odd)
    assert sorted(tuple(r) for r in twice.select("trip_id", "x", "y").collect()) == sorted(tuple(r) for r in orig.collect())


def _kdb(points, box, cap=1000, maxd=16, splits=None):
    """Leaves with points; ``splits`` receives the split value of each inner cell."""
    leaves = []

    def split(cid, depth, b, pts):
        if len(pts) > cap and depth < maxd:
            ax = 0 if depth % 2 == 0 else 1
            s = sorted(p[ax] for p in pts)[math.ceil(len(pts) / 2) - 1]
            if splits is not None:
                splits[cid] = s
            lo = [p for p in pts if p[ax] < s]
            hi = [p for p in pts if p[ax] >= s]
            b0 = (b[0], b[1], s, b[3]) if ax == 0 else (b[0], b[1], b[2], s)
            b1 = (s, b[1], b[2], b[3]) if ax == 0 else (b[0], s, b[2], b[3])
            split(cid + "0", depth + 1, b0, lo)
            split(cid + "1", depth + 1, b1, hi)
        elif pts:
            leaves.append((cid, depth, *b, len(pts)))

    split("", 0, box, points)
    return leaves


def test_cells_kdb_and_quad(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pts = [(x, y) for _, x, y in B.pickups(d) if -74.26 <= x <= -73.70 and 40.49 <= y <= 40.92]
    want = sorted(_kdb(pts, (-74.26, 40.49, -73.70, 40.92)))
    got = sorted(tuple(r) for r in layout.cells_kdb(spark, d).collect())
    assert got == want
    quad = layout.cells_quad(spark, d).collect()
    assert sum(r.n for r in quad) == len(pts)
    assert all(r.n <= 1000 or r.depth == 12 for r in quad)


def test_cells_assign_puts_dropoffs_in_their_leaf(spark, small):
    x0, y0, x1, y1 = layout.BOX
    splits, want = {}, Counter()
    _kdb([(x, y) for _, x, y in B.pickups(small) if x0 <= x <= x1 and y0 <= y <= y1], layout.BOX, splits=splits)
    for r in B.table(small, "trips").itertuples():
        place = B.dec(r.dropoff_lon), B.dec(r.dropoff_lat)
        if None in place:
            continue
        cell = "" if x0 <= place[0] <= x1 and y0 <= place[1] <= y1 else None
        while cell in splits:
            cell += "0" if place[len(cell) % 2] < splits[cell] else "1"
        want[r.trip_id, cell] += 1
    assert Counter(tuple(r) for r in layout.cells_assign(spark, small).collect()) == want


def test_shapefile_round_trip_keeps_shapes(spark, odd):
    cols = ["landmark_id", "mtfcc", "part_count", "ring_count", "vertex_count", "xmin", "ymin", "xmax", "ymax"]
    a = {r.landmark_id: r for r in loading.landmarks_wkt_load(spark, odd).collect()}
    b = {r.landmark_id: r for r in loading.landmark_shapefile_roundtrip(spark, odd).collect()}
    assert set(a) == set(b)
    for k in a:
        assert tuple(a[k][c] for c in cols) == tuple(b[k][c] for c in cols)
        assert close(a[k].area, b[k].area)
        assert a[k].fullname == b[k].fullname


def _seg_inter(a, b, c, d):
    def orient(p, q, r):
        v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return (v > 0) - (v < 0)

    d1, d2, d3, d4 = orient(c, d, a), orient(c, d, b), orient(a, b, c), orient(a, b, d)
    if d1 == 0 and d2 == 0:
        return max(a[0], b[0]) >= min(c[0], d[0]) and max(c[0], d[0]) >= min(a[0], b[0]) and max(a[1], b[1]) >= min(c[1], d[1]) and max(c[1], d[1]) >= min(a[1], b[1])
    return d1 * d2 <= 0 and d3 * d4 <= 0


def test_zip_landmark_pairs(spark, odd):
    zips = B.table(odd, "zip_boxes").dropna(subset=["x1", "y1", "x2", "y2"]).drop_duplicates("zcta")
    want = set()
    for r, parts in B.landmarks(odd):
        es = B.edges(parts)
        verts = [v for p in parts for ring in p for v in ring]
        for z in zips.itertuples(index=False):
            x0, x1, y0, y1 = min(z.x1, z.x2), max(z.x1, z.x2), min(z.y1, z.y2), max(z.y1, z.y2)
            corners = [(x0, y0), (x0, y1), (x1, y1), (x1, y0)]
            hit = any(x0 <= x <= x1 and y0 <= y <= y1 for x, y in verts)
            hit = hit or any(any(B.pip(cx, cy, es)) for cx, cy in corners)
            hit = hit or any(_seg_inter(corners[i], corners[(i + 1) % 4], (e[0], e[1]), (e[2], e[3])) for i in range(4) for e in es)
            if hit:
                want.add((z.zcta, r.landmark_id))
    got = {(r.zcta, r.landmark_id) for r in joins.zip_landmark_pairs(spark, odd).collect()}
    assert got == want and want


def test_road_county_intersections(spark, odd):
    roads = B.table(odd, "roads").drop_duplicates("road_id")
    lines = {}
    for r in roads.itertuples(index=False):
        toks = [t.strip() for t in r.path.split(",")]
        if len(toks) >= 4 and len(toks) % 2 == 0 and all(B.DEC.fullmatch(t) for t in toks):
            lines[r.road_id] = [(float(toks[i]), float(toks[i + 1])) for i in range(0, len(toks), 2)]
    want = set()
    for c in B.table(odd, "counties").itertuples(index=False):
        parts = B.parse_wkt(c.wkt)
        if not parts:
            continue
        es = B.edges(parts)
        for rid, v in lines.items():
            if any(any(B.pip(x, y, es)) for x, y in v) or any(
                _seg_inter(v[i], v[i + 1], (e[0], e[1]), (e[2], e[3])) for i in range(len(v) - 1) for e in es
            ):
                want.add((rid, c.geoid))
    got = {(r.road_id, r.geoid) for r in joins.road_county_intersections(spark, odd).collect()}
    assert got == want and want


def test_road_outline_place_join(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    places = B.table(d, "places").dropna(subset=["lon", "lat"])
    want = {}
    for r in B.table(d, "roads").drop_duplicates("road_id").itertuples(index=False):
        if r.outline is None:
            continue
        toks = [t.strip() for t in r.outline.split(",")]
        if len(toks) < 8 or len(toks) % 2 or not all(B.DEC.fullmatch(t) for t in toks):
            continue
        ring = [(float(toks[i]), float(toks[i + 1])) for i in range(0, len(toks), 2)]
        if ring[0] != ring[-1]:
            continue
        es = B.edges([[ring]])
        ids = sorted(p.place_id for p in places.itertuples(index=False) if any(B.pip(p.lon, p.lat, es)))
        if ids:
            want[r.road_id] = ids
    got = {r.road_id: list(r.place_ids) for r in joins.road_outline_place_join(spark, d).collect()}
    assert got == want


def test_landmark_trip_distance_pairs(spark, small):
    cents = [(r.landmark_id, *B.centroid(p)) for r, p in B.landmarks(small)]
    want = Counter()
    for t, x, y in B.pickups(small):
        for lid, cx, cy in cents:
            if math.sqrt((x - cx) ** 2 + (y - cy) ** 2) <= 0.001:
                want[(lid, t)] += 1
    got = Counter((r.landmark_id, r.trip_id) for r in joins.landmark_trip_distance_pairs(spark, small).collect())
    assert got == want


def test_trip_landmark_flows(spark, odd):
    tr = B.table(odd, "trips")
    filled = tr.notna().sum(axis=1)
    tr = tr.assign(_f=filled).sort_values(["trip_id", "received_at", "_f"]).groupby("trip_id").tail(1)
    lms = [(r.landmark_id, B.edges(p)) for r, p in B.landmarks(odd)]
    want = Counter()
    for r in tr.itertuples(index=False):
        px, py, dx, dy = B.dec(r.pickup_lon), B.dec(r.pickup_lat), B.dec(r.dropoff_lon), B.dec(r.dropoff_lat)
        if None in (px, py, dx, dy):
            continue
        orig = [lid for lid, es in lms if any(B.pip(px, py, es))]
        dest = [lid for lid, es in lms if any(B.pip(dx, dy, es))]
        for o in orig:
            for d in dest:
                want[(o, d)] += 1
    got = {(r.origin_landmark_id, r.destination_landmark_id): r.trips for r in joins.trip_landmark_flows(spark, odd).collect()}
    assert got == dict(want) and want


def test_place_neighbour_groups_match_counts(spark, odd):
    groups = {r.place_id: list(r.neighbour_ids) for r in joins.place_neighbour_groups(spark, odd).collect()}
    counts = {r.place_id: r.neighbours for r in joins.place_neighbour_counts(spark, odd).collect()}
    assert {k: len(v) for k, v in groups.items()} == counts
    assert all(k in v and v == sorted(v) for k, v in groups.items())


def _swath_points(d):
    import numpy as np

    listed = {g.strip().lower() for g in B.table(d, "granules").granule}
    rows = B.table(d, "swath_rows")
    rows = rows[rows.granule.str.strip().str.lower().isin(listed)]
    lines = {}
    for r in rows.itertuples(index=False):
        lines.setdefault((r.granule, r.variable, r.line), list(r.samples))
    out = {}
    for (g, var, i), lat in lines.items():
        if var != "Latitude" or (g, "Longitude", i) not in lines:
            continue
        lon = lines[(g, "Longitude", i)]
        for j in range(len(lat)):
            if j >= len(lon) or lat[j] is None or lon[j] is None or np.isnan(lat[j]) or np.isnan(lon[j]):
                continue
            vals = []
            for v in ("LST", "QC", "Error_LST", "Emis_31", "Emis_32"):
                data = lines.get((g, v, 2 + 5 * i))
                k = 2 + 5 * j
                x = data[k] if data is not None and k < len(data) else None
                vals.append(None if x is None or (isinstance(x, float) and np.isnan(x)) else float(x))
            out[(g, i, j)] = (lon[j], lat[j], *vals)
    return out


def test_swath_points_and_county_mean(spark, odd):
    want = _swath_points(odd)
    got = {(r.granule, r.line, r.sample): (r.lon, r.lat, r.lst, r.qc, r.error_lst, r.emis_31, r.emis_32) for r in loading.swath_to_points(spark, odd).collect()}
    assert got == want and want
    counties = [(r.geoid, B.edges(B.parse_wkt(r.wkt))) for r in B.table(odd, "counties").itertuples(index=False) if B.parse_wkt(r.wkt)]
    sums = defaultdict(list)
    for lon, lat, lst, *_ in want.values():
        if lst is None or lst == 0:
            continue
        for geoid, es in counties:
            if any(B.pip(lon, lat, es)):
                sums[geoid].append(0.02 * lst)
    got_mean = {r.geoid: (r.observations, r.mean_lst_k) for r in joins.county_mean_lst(spark, odd).collect()}
    assert set(got_mean) == set(sums)
    for k, v in sums.items():
        assert got_mean[k][0] == len(v) and close(got_mean[k][1], sum(v) / len(v))


def test_trips_ingest_rerun_leaves_the_same_tables(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted((tuple(r) for r in loading.trips_ingest(spark, odd, out_dir=out).collect()), key=repr)
    again = sorted((tuple(r) for r in loading.trips_ingest(spark, odd, out_dir=out).collect()), key=repr)
    assert first == again
    quarantine = spark.read.parquet(out + "/quarantine").count()
    total = B.table(odd, "trips").shape[0]
    assert len(first) + quarantine == total
    for r in loading.trips_ingest(spark, odd, out_dir=out).collect():
        assert -180 <= r.pickup_x <= 180 and -90 <= r.pickup_y <= 90 and (r.pickup_x, r.pickup_y) != (0.0, 0.0)
        assert r.vendor == r.vendor.strip().upper()


def _albers(lon, lat):
    # GRS80, standard parallels 50 and 58.5 N, origin 45 N 126 W, false easting 1e6.
    a, f = 6378137.0, 1 / 298.257222101
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(p):
        return math.cos(p) / math.sqrt(1 - e2 * math.sin(p) ** 2)

    def q(p):
        s = math.sin(p)
        return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    p1, p2, p0 = map(math.radians, (50.0, 58.5, 45.0))
    n = (m(p1) ** 2 - m(p2) ** 2) / (q(p2) - q(p1))
    c = m(p1) ** 2 + n * q(p1)
    rho0 = a * math.sqrt(c - n * q(p0)) / n
    rho = a * math.sqrt(c - n * q(math.radians(lat))) / n
    theta = n * math.radians(lon + 126.0)
    return 1000000.0 + rho * math.sin(theta), rho0 - rho * math.cos(theta)


def test_projected_layers(spark, odd):
    R = 6378137.0
    merc = {}
    for r, parts in B.landmarks(odd):
        proj = [[[(R * x * math.pi / 180, R * math.log(math.tan(math.pi / 4 + y * math.pi / 360))) for x, y in ring] for ring in p] for p in parts]
        xs = [v[0] for p in proj for ring in p for v in ring]
        merc[r.landmark_id] = (min(xs), max(xs), B.area(proj))
    got = {r.landmark_id: (r.xmin, r.xmax, r.area_m2) for r in loading.landmarks_mercator(spark, odd).collect()}
    assert set(got) == set(merc)
    for k, v in merc.items():
        assert all(close(a, b, 1e-9) for a, b in zip(got[k], v))
    alb = {}
    for c in B.table(odd, "counties").itertuples(index=False):
        parts = B.parse_wkt(c.wkt)
        if parts:
            proj = [[[_albers(x, y) for x, y in ring] for ring in p] for p in parts]
            alb[c.geoid] = B.area(proj)
    got = {r.geoid: r.area_m2 for r in loading.counties_albers(spark, odd).collect()}
    assert set(got) == set(alb)
    assert all(close(got[k], alb[k], 1e-9) for k in alb)


def _quad(points, box, cap=1000, maxd=12):
    leaves = []

    def split(cid, b, pts):
        if len(pts) > cap and len(cid) < maxd:
            mx, my = (b[0] + b[2]) / 2.0, (b[1] + b[3]) / 2.0
            kids = {0: [], 1: [], 2: [], 3: []}
            for x, y in pts:
                kids[(2 if y >= my else 0) + (1 if x >= mx else 0)].append((x, y))
            boxes = {0: (b[0], b[1], mx, my), 1: (mx, b[1], b[2], my), 2: (b[0], my, mx, b[3]), 3: (mx, my, b[2], b[3])}
            for k in range(4):
                if kids[k]:
                    split(cid + str(k), boxes[k], kids[k])
        elif pts:
            leaves.append((cid, len(cid), *b, len(pts)))

    split("", box, points)
    return leaves


def test_cells_quad_equals_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pts = [(x, y) for _, x, y in B.pickups(d) if -74.26 <= x <= -73.70 and 40.49 <= y <= 40.92]
    want = sorted(_quad(pts, (-74.26, 40.49, -73.70, 40.92)))
    got = sorted(tuple(r) for r in layout.cells_quad(spark, d).collect())
    assert got == want


def test_cluster_layer_keys_and_order(spark, small):
    def z(x, y):
        if not (-74.26 <= x <= -73.70 and 40.49 <= y <= 40.92):
            return None
        gx = min(65535, math.floor((x + 74.26) / 0.56 * 65536))
        gy = min(65535, math.floor((y - 40.49) / 0.43 * 65536))
        return sum(((gx >> b) & 1) << (2 * b) | ((gy >> b) & 1) << (2 * b + 1) for b in range(16))

    import pyarrow.parquet as pq

    layer = layout.cluster_layer(spark, small)
    want = Counter((t, x, y, z(x, y)) for t, x, y in B.pickups(small))
    assert Counter((r.trip_id, r.x, r.y, r.z_key) for r in layer.collect()) == want
    # Stored files: each sorted by key with nulls last, files on disjoint ranges.
    ranges = []
    for f in sorted(layer.inputFiles()):
        keys = pq.read_table(f.replace("file://", "").replace("file:", "")).column("z_key").to_pylist()
        present = [k for k in keys if k is not None]
        assert present == sorted(present) and all(k is None for k in keys[len(present):])
        if present:
            ranges.append((present[0], present[-1]))
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_files_and_row_groups_read_by_each_window(spark, small):
    read = {r.window_id: r for r in layout.range_clustered_files_read(spark, small).collect()}
    assert sorted(read) == [w[0] for w in layout.RANGE_WINDOWS]
    everything, one_block = read[3], read[4]
    assert 0 < one_block.files_read < everything.files_read <= everything.files
    assert one_block.files_read <= one_block.row_groups_read <= one_block.row_groups
    for r in layout.range_clustered(spark, small).collect():
        assert r.pickups == 0 or read[r.window_id].rows_read >= r.pickups


@pytest.mark.parametrize("task_rows", [50, 400])
def test_kdb_cells_split_by_spark_or_within_a_task(spark, small, task_rows):
    """Where the work of a single task begins changes no cell."""
    points = layout._pickups_in_box(spark, small)
    want = _kdb([(r.x, r.y) for r in points.collect()], layout.BOX, 100)
    got = layout.LO.kdb_cells(spark, points, layout.BOX, 100, 16, task_rows).where("n > 0")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 4


def test_kdb_cells_of_one_hot_place_and_of_none(spark):
    schema = "x double, y double"
    hot = spark.createDataFrame([(1.0, 1.0)] * 9 + [(0.25, 0.5)], schema)
    for task_rows in (0, 100):
        leaves = layout.LO.kdb_cells(spark, hot, (0, 0, 1, 1), 3, 6, task_rows).collect()
        assert sorted(tuple(r) for r in leaves if r.n) == sorted(_kdb([(1.0, 1.0)] * 9 + [(0.25, 0.5)], (0, 0, 1, 1), 3, 6))
        assert sum(r.n for r in leaves) == 10
    none = layout.LO.kdb_cells(spark, hot.limit(0), (0, 0, 1, 1)).collect()
    assert [tuple(r) for r in none] == [("", 0, 0.0, 0.0, 1.0, 1.0, 0)]
