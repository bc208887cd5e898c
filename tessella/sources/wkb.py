"""Hex WKB polygons to the parts column, decoded in Arrow batches.

WKB needs byte-level reads (byte order flags, counts, IEEE doubles) that
Spark SQL cannot express, so decoding is a vectorised pandas UDF: each batch
of hex strings is decoded on the executors with ``struct`` and returned as
the same ``parts`` struct the WKT reader builds, plus a refusal reason.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

_VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
WKB_RESULT = StructType(
    [
        StructField("kind", StringType()),
        StructField("parts", ArrayType(ArrayType(ArrayType(_VERTEX)))),
        StructField("error", StringType()),
    ]
)

# WKB geometry type codes used here.
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6


class _Bad(Exception):
    pass


def _read_polygon(buf: bytes, pos: int, order: str):
    (nrings,) = struct.unpack_from(order + "I", buf, pos)
    pos += 4
    rings = []
    for _ in range(nrings):
        (npts,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        if pos + 16 * npts > len(buf):
            raise _Bad("truncated")
        vals = struct.unpack_from(order + "d" * (2 * npts), buf, pos)
        pos += 16 * npts
        ring = [{"x": vals[2 * k], "y": vals[2 * k + 1]} for k in range(npts)]
        if npts < 4:
            raise _Bad("too few vertices")
        if ring[0] != ring[-1]:
            raise _Bad("open ring")
        rings.append(ring)
    return rings, pos


def _header(buf: bytes, pos: int):
    if pos + 5 > len(buf):
        raise _Bad("truncated")
    flag = buf[pos]
    if flag not in (0, 1):
        raise _Bad("bad byte order")
    order = "<" if flag == 1 else ">"
    (gtype,) = struct.unpack_from(order + "I", buf, pos + 1)
    return order, gtype, pos + 5


def decode_wkb_polygon(hex_text):
    """(kind, parts, error) for one hex WKB value."""
    if hex_text is None:
        return None, None, "null"
    try:
        buf = bytes.fromhex(hex_text.strip())
    except ValueError:
        return None, None, "malformed hex"
    try:
        order, gtype, pos = _header(buf, 0)
        if gtype == WKB_POLYGON:
            rings, pos = _read_polygon(buf, pos, order)
            parts, kind = [rings], "POLYGON"
        elif gtype == WKB_MULTIPOLYGON:
            (n,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            parts = []
            for _ in range(n):
                o2, t2, pos = _header(buf, pos)
                if t2 != WKB_POLYGON:
                    raise _Bad("unexpected member type")
                rings, pos = _read_polygon(buf, pos, o2)
                parts.append(rings)
            kind = "MULTIPOLYGON"
        else:
            raise _Bad("not a polygon")
        if pos != len(buf):
            raise _Bad("trailing bytes")
        if not parts or any(not p for p in parts):
            raise _Bad("empty")
        return kind, parts, None
    except _Bad as e:
        return None, None, str(e)
    except struct.error:
        return None, None, "truncated"


@F.pandas_udf(WKB_RESULT)
def _decode_batch(hex_values: pd.Series) -> pd.DataFrame:
    out = [decode_wkb_polygon(v) for v in hex_values]
    return pd.DataFrame({"kind": [o[0] for o in out], "parts": [o[1] for o in out], "error": [o[2] for o in out]})


def wkb_polygon(hex_col) -> Column:
    """Struct(kind, parts, error) decoded from a hex WKB text column."""
    return _decode_batch(F.col(hex_col) if isinstance(hex_col, str) else hex_col)
