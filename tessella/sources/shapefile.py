"""Shapefile sets (.shp geometry, .shx index, .dbf attributes, .cpg charset,
.prj CRS) written from and read into polygon layers.

Writing: each task writes one shapefile set per Arrow batch, named after its
partition and batch, so no task holds more than a batch of shapes and a retried
task rewrites the same files. Reading: ``binaryFile`` lists the files, they are
joined on their file stem, and each set is decoded on the executors; many sets
are read in parallel.

Polygon records hold all rings of a shape; shells are written clockwise and
holes counter-clockwise, which is how the reader groups rings into parts. The
dBase format limits text fields to 254 bytes and pads them with spaces. Values
that a field can't hold as they are go whole into a ``.json`` file beside the
set, which the reader puts back; other programs see them cut. Missing values
are written as blanks and read back as nulls.
"""

from __future__ import annotations

import datetime
import json
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tessella.sinks.files import WRITTEN_SCHEMA, save

# Shape type code of polygons and the WGS 84 (EPSG:4326) CRS text of .prj files.
SHAPE_POLYGON = 5
WGS84_PRJ = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)

_VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
PARTS_TYPE = ArrayType(ArrayType(ArrayType(_VERTEX)))


def _signed2(ring) -> float:
    return sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1] for i in range(len(ring) - 1))


def _oriented(parts) -> list[list[tuple[float, float]]]:
    rings = []
    for p in parts:
        for j, r in enumerate(p):
            pts = [(v["x"], v["y"]) for v in r]
            clockwise = _signed2(pts) < 0
            if (j == 0) != clockwise:
                pts = pts[::-1]
            rings.append(pts)
    return rings


def _shp_record(rings) -> bytes:
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    starts, k = [], 0
    for r in rings:
        starts.append(k)
        k += len(r)
    body = struct.pack("<i4d2i", SHAPE_POLYGON, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(starts)}i", *starts)
    body += struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
    return body


def _header(length_words: int, box) -> bytes:
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_words) + struct.pack("<2i4d4d", 1000, SHAPE_POLYGON, *box, 0.0, 0.0, 0.0, 0.0)


def _cell(value, kind: str, width: int) -> bytes:
    """A dBase field: numbers to the right, text to the left, cut between characters."""
    if value is None:
        return b" " * width
    if kind == "N":
        return str(int(value)).rjust(width).encode("ascii")[:width]
    return str(value).encode("utf-8")[:width].decode("utf-8", errors="ignore").encode("utf-8").ljust(width, b" ")


def _value(field: bytes, kind: str, charset: str = "utf-8"):
    """What a dBase field holds, None if it is blank."""
    text = field.decode(charset, errors="replace")
    if not text.strip(" "):
        return None
    return int(text) if kind == "N" else text.rstrip(" ")


def _beyond_fields(rows, fields) -> dict[str, dict[int, object]]:
    """Values by field and row that don't come back whole from their dBase field."""
    lost = {}
    for i, row in enumerate(rows):
        for (name, kind, width), v in zip(fields, row):
            v = int(v) if v is not None and kind == "N" else v
            if _value(_cell(v, kind, width), kind) != v:
                lost.setdefault(name, {})[i] = v
    return lost


def _dbf(rows, fields) -> bytes:
    """dBase III table; fields are (name, type 'C'|'N', width)."""
    today = datetime.date.today()
    rec_len = 1 + sum(w for _, _, w in fields)
    head_len = 32 + 32 * len(fields) + 1
    out = bytearray(struct.pack("<BBBBIHH20x", 3, today.year - 1900, today.month, today.day, len(rows), head_len, rec_len))
    for name, kind, width in fields:
        out += struct.pack("<11sc4xBB14x", name.encode("ascii")[:11], kind.encode("ascii"), width, 0)
    out += b"\r"
    for row in rows:
        out += b" "
        out += b"".join(_cell(v, kind, width) for (_, kind, width), v in zip(fields, row))
    out += b"\x1a"
    return bytes(out)


def write_shapefiles(layer: DataFrame, folder: str, fields: list[tuple[str, str, int]]) -> DataFrame:
    """Write ``layer`` (attribute columns named in ``fields``, parts) as
    shapefile sets ``part-<partition>-<batch>.*`` in ``folder``; returns the
    files written. An empty layer writes none."""
    cols = [f[0] for f in fields]
    # Geometry crosses to Python as JSON text: nested struct arrays do not
    # convert to pandas.
    src = layer.select(*cols, F.to_json("parts").alias("parts"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition = TaskContext.get().partitionId()
        for n, pdf in enumerate(batches):
            if len(pdf):
                files = _shapefile_set(pdf, fields)
                named = [(f"part-{partition:05d}-{n:05d}{ext}", data) for ext, data in files.items()]
                yield pd.DataFrame(save(folder, named), columns=["name", "path", "bytes"])

    return src.mapInPandas(run, WRITTEN_SCHEMA)


def _shapefile_set(pdf: pd.DataFrame, fields: list[tuple[str, str, int]]) -> dict[str, bytes]:
    """The contents of one set's files by extension."""
    records, index, offset = [], [], 50
    xs, ys = [], []
    for i, parts in enumerate(pdf["parts"]):
        rings = _oriented(json.loads(parts))
        body = _shp_record(rings)
        records.append(struct.pack(">2i", i + 1, len(body) // 2) + body)
        index.append(struct.pack(">2i", offset, len(body) // 2))
        offset += 4 + len(body) // 2
        xs += [p[0] for r in rings for p in r]
        ys += [p[1] for r in rings for p in r]
    box = (min(xs), min(ys), max(xs), max(ys))
    rows = [[None if pd.isna(v) else v for v in r] for r in pdf[[f[0] for f in fields]].itertuples(index=False, name=None)]
    return {
        ".shp": _header(offset, box) + b"".join(records),
        ".shx": _header(50 + 4 * len(index), box) + b"".join(index),
        ".dbf": _dbf(rows, fields),
        ".cpg": b"UTF-8",
        ".prj": WGS84_PRJ.encode("ascii"),
        ".json": json.dumps(_beyond_fields(rows, fields)).encode("utf-8"),
    }


def _parse_shp(data: bytes):
    shapes, pos = [], 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">2i", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + 2 * words]
        pos += 8 + 2 * words
        stype = struct.unpack("<i", body[:4])[0]
        if stype != SHAPE_POLYGON:
            shapes.append(None)
            continue
        nparts, npts = struct.unpack("<2i", body[36:44])
        starts = list(struct.unpack(f"<{nparts}i", body[44 : 44 + 4 * nparts])) + [npts]
        coords = struct.unpack(f"<{2 * npts}d", body[44 + 4 * nparts : 44 + 4 * nparts + 16 * npts])
        rings = [[(coords[2 * k], coords[2 * k + 1]) for k in range(starts[i], starts[i + 1])] for i in range(nparts)]
        parts = []
        for r in rings:
            if _signed2(r) < 0 or not parts:
                parts.append([r])
            else:
                parts[-1].append(r)
        shapes.append(json.dumps([[[{"x": x, "y": y} for x, y in r] for r in p] for p in parts]))
    return shapes


def _parse_dbf(data: bytes, charset: str):
    n, head_len, rec_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while data[pos] != 0x0D:
        name = data[pos : pos + 11].split(b"\x00")[0].decode("ascii")
        kind = chr(data[pos + 11])
        width = data[pos + 16]
        fields.append((name, kind, width))
        pos += 32
    rows = []
    for i in range(n):
        rec = data[head_len + i * rec_len : head_len + (i + 1) * rec_len]
        off, row = 1, {}
        for name, kind, width in fields:
            raw = rec[off : off + width]
            off += width
            row[name] = _value(raw, kind, charset)
        rows.append(row)
    return rows


def read_shapefiles(spark: SparkSession, folder: str, attributes: StructType) -> DataFrame:
    """Read every shapefile set in ``folder`` into (attributes..., parts)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{shp,dbf,cpg,json}").load(folder)
    files = files.select(
        F.regexp_replace("path", r"\.[A-Za-z]+$", "").alias("stem"),
        F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1)).alias("ext"),
        "content",
    )
    sets = files.groupBy("stem").pivot("ext", ["shp", "dbf", "cpg", "json"]).agg(F.first("content"))
    out_schema = StructType(list(attributes.fields) + [StructField("parts", StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for shp, dbf, cpg, whole in zip(pdf["shp"], pdf["dbf"], pdf["cpg"], pdf["json"]):
                if shp is None or dbf is None:
                    continue
                charset = bytes(cpg).decode("ascii").strip() if cpg is not None else "latin-1"
                table = _parse_dbf(bytes(dbf), charset)
                for name, values in json.loads(bytes(whole)).items() if whole is not None else ():
                    for i, value in values.items():
                        table[int(i)][name] = value
                for geom, attrs in zip(_parse_shp(bytes(shp)), table):
                    rows.append({**{f.name: attrs.get(f.name) for f in attributes.fields}, "parts": geom})
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    decoded = sets.mapInPandas(run, out_schema)
    return decoded.withColumn("parts", F.from_json("parts", PARTS_TYPE))

