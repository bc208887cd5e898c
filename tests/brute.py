"""Brute-force reference implementations used only by the tests.

Plain Python loops over the raw tables (read with pandas): a WKT reader, the
even-odd point-in-polygon test with edge detection, shoelace measures and
planar distances. They are deliberately simple so that the Spark jobs can be
checked against an independent formulation.
"""

import math
import os
import re

import pandas as pd

DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def table(sf_dir, name):
    return pd.read_parquet(os.path.join(sf_dir, f"{name}.parquet"))


def dec(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DEC.fullmatch(t) else None


def parse_wkt(text):
    """Parts (list of rings of (x, y)) of POLYGON / MULTIPOLYGON WKT, or None."""
    if text is None:
        return None
    s = re.sub(r"\s+", " ", text.strip()).upper()
    s = re.sub(r" ?([(),]) ?", r"\1", s)
    if s.startswith("MULTIPOLYGON("):
        body, multi = s[len("MULTIPOLYGON"):], True
    elif s.startswith("POLYGON("):
        body, multi = s[len("POLYGON"):], False
    else:
        return None
    pos = 0

    def expect(ch):
        nonlocal pos
        if pos >= len(body) or body[pos] != ch:
            raise ValueError
        pos += 1

    def ring():
        nonlocal pos
        expect("(")
        end = body.find(")", pos)
        if end < 0:
            raise ValueError
        pts = []
        for v in body[pos:end].split(","):
            m = re.fullmatch(f"({NUM}) ({NUM})", v)
            if not m:
                raise ValueError
            pts.append((float(m.group(1)), float(m.group(2))))
        pos = end + 1
        if len(pts) < 4 or pts[0] != pts[-1]:
            raise ValueError
        return pts

    def polygon():
        nonlocal pos
        expect("(")
        rings = [ring()]
        while pos < len(body) and body[pos] == ",":
            pos += 1
            rings.append(ring())
        expect(")")
        return rings

    try:
        if multi:
            expect("(")
            parts = [polygon()]
            while pos < len(body) and body[pos] == ",":
                pos += 1
                parts.append(polygon())
            expect(")")
        else:
            parts = [polygon()]
        if pos != len(body):
            return None
        return parts
    except ValueError:
        return None


def edges(parts):
    return [(r[i][0], r[i][1], r[i + 1][0], r[i + 1][1]) for p in parts for r in p for i in range(len(r) - 1)]


def pip(px, py, es):
    """(inside by even-odd, on an edge)."""
    inside, on = False, False
    for x1, y1, x2, y2 in es:
        if (x2 - x1) * (py - y1) == (y2 - y1) * (px - x1) and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            on = True
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside, on


def ring_area2(r):
    return sum(r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1] for i in range(len(r) - 1))


def area(parts):
    return sum(abs(ring_area2(p[0])) / 2 - sum(abs(ring_area2(h)) / 2 for h in p[1:]) for p in parts)


def centroid(parts):
    a = mx = my = 0.0
    for p in parts:
        for j, r in enumerate(p):
            w = 1.0 if j == 0 else -1.0
            a2 = ring_area2(r)
            sx = sum((r[i][0] + r[i + 1][0]) * (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1]) for i in range(len(r) - 1))
            sy = sum((r[i][1] + r[i + 1][1]) * (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1]) for i in range(len(r) - 1))
            s = math.copysign(1.0, a2) if a2 else 0.0
            a += w * abs(a2) / 2
            mx += w * s * sx / 6
            my += w * s * sy / 6
    return mx / a, my / a


def pickups(sf_dir, *keep):
    out = []
    for r in table(sf_dir, "trips").itertuples(index=False):
        x, y = dec(r.pickup_lon), dec(r.pickup_lat)
        if x is not None and y is not None:
            out.append((r.trip_id, x, y, *[getattr(r, k) for k in keep]))
    return out


def landmarks(sf_dir):
    out = []
    for r in table(sf_dir, "landmarks").itertuples(index=False):
        parts = parse_wkt(r.geom_wkt)
        if parts:
            out.append((r, parts))
    return out


def seg_dist(px, py, x1, y1, x2, y2):
    vx, vy = x2 - x1, y2 - y1
    l2 = vx * vx + vy * vy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - x1) * vx + (py - y1) * vy) / l2))
    qx, qy = x1 + t * vx, y1 + t * vy
    return math.sqrt((px - qx) ** 2 + (py - qy) ** 2)
