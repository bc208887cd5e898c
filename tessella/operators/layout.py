"""Spatial bucketing: density-adaptive cells and Z-order clustering.

The cell tables play the role of spatial partitioners: a small table of cell
boxes that any layer can be bucketed by with a join, stored so that several
layers share one layout. Splits are exact (computed from the data, not a
sample), so the same input always gives the same cells.

* Quadrant cells: every pickup gets its full quadrant path once; counting all
  prefixes of the paths gives every candidate cell's count in one aggregate,
  and a cell is a leaf when its parent split and it does not.
* KDB cells: recursive median splits. Large cells are split a level at a time,
  each median found by histograms that narrow down to one value; cells small
  enough for one task are split down to their leaves there.
* STR cells: global positions from a range-partitioned sort plus per-partition
  offsets, never a single-partition window.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessella.session import new_table_path, stored
from tessella.storage import open_store

HISTOGRAM_BINS = 4096
# Distinct places that one task splits into cells by itself, some 10 MB.
TASK_ROWS = 250_000
CELL_SCHEMA = "cell_id string, depth int, xmin double, ymin double, xmax double, ymax double, n bigint"
CELL_ARROW = pa.schema([("cell_id", pa.string()), ("depth", pa.int32()), *((c, pa.float64()) for c in ("xmin", "ymin", "xmax", "ymax")), ("n", pa.int64())])
CELL_COLUMNS = CELL_ARROW.names
# Rows of a stored point layer that make a file of some 100 MB.
ROWS_PER_FILE = 4_000_000
ROW_GROUPS = pa.schema([("file", pa.string()), ("rows", pa.int64()), *((c, pa.float64()) for c in ("xmin", "ymin", "xmax", "ymax"))])


def quad_paths(points: DataFrame, box, depth: int, x: str = "x", y: str = "y") -> DataFrame:
    """Adds ``path``: the quadrant digits of each point down to ``depth``
    (0 lower-left, 1 lower-right, 2 upper-left, 3 upper-right; points on a
    midline go up and right)."""
    x0, y0, x1, y1 = box
    init = F.struct(
        F.lit(float(x0)).alias("x0"), F.lit(float(y0)).alias("y0"), F.lit(float(x1)).alias("x1"), F.lit(float(y1)).alias("y1"), F.lit("").alias("p")
    )

    def step(acc, _):
        mx = (acc["x0"] + acc["x1"]) / 2.0
        my = (acc["y0"] + acc["y1"]) / 2.0
        right = F.col(x) >= mx
        up = F.col(y) >= my
        digit = F.when(up, F.lit(2)).otherwise(F.lit(0)) + F.when(right, F.lit(1)).otherwise(F.lit(0))
        return F.struct(
            F.when(right, mx).otherwise(acc["x0"]).alias("x0"),
            F.when(up, my).otherwise(acc["y0"]).alias("y0"),
            F.when(right, acc["x1"]).otherwise(mx).alias("x1"),
            F.when(up, acc["y1"]).otherwise(my).alias("y1"),
            F.concat(acc["p"], digit.cast("string")).alias("p"),
        )

    return points.withColumn("path", F.aggregate(F.sequence(F.lit(1), F.lit(depth)), init, step)["p"])


def quad_bounds(cell_id: F.Column, box) -> dict[str, F.Column]:
    """Bounds of a quadrant cell from its digit string."""
    x0, y0, x1, y1 = box
    init = F.struct(F.lit(float(x0)).alias("x0"), F.lit(float(y0)).alias("y0"), F.lit(float(x1)).alias("x1"), F.lit(float(y1)).alias("y1"))

    def step(acc, d):
        mx = (acc["x0"] + acc["x1"]) / 2.0
        my = (acc["y0"] + acc["y1"]) / 2.0
        right = (d == "1") | (d == "3")
        up = (d == "2") | (d == "3")
        return F.struct(
            F.when(right, mx).otherwise(acc["x0"]).alias("x0"),
            F.when(up, my).otherwise(acc["y0"]).alias("y0"),
            F.when(right, acc["x1"]).otherwise(mx).alias("x1"),
            F.when(up, acc["y1"]).otherwise(my).alias("y1"),
        )

    digits = F.when(F.length(cell_id) == 0, F.array().cast("array<string>")).otherwise(F.split(cell_id, ""))
    b = F.aggregate(digits, init, step)
    return {"xmin": b["x0"], "ymin": b["y0"], "xmax": b["x1"], "ymax": b["y1"]}


def quad_cells(points: DataFrame, box, capacity: int = 1000, max_depth: int = 12) -> DataFrame:
    """Leaves of the quadrant tree: (cell_id, depth, bounds, n).

    Points are collapsed to weighted distinct coordinates first (identical
    coordinates never separate), so a hot spot costs one path."""
    weighted = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("_w"))
    paths = quad_paths(weighted, box, max_depth)
    prefixes = paths.select(F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("d"), "path", "_w").select(
        F.expr("substring(path, 1, d)").alias("cell_id"), "_w"
    )
    counts = prefixes.groupBy("cell_id").agg(F.sum("_w").alias("n")).withColumn("depth", F.length("cell_id"))
    parents = counts.select(F.col("cell_id").alias("_parent"), F.col("n").alias("_pn"))
    c = counts.withColumn("_parent", F.expr("substring(cell_id, 1, length(cell_id) - 1)"))
    c = c.join(parents, "_parent", "left")
    leaf = ((F.col("depth") == 0) | (F.col("_pn") > capacity)) & ((F.col("n") <= capacity) | (F.col("depth") == max_depth))
    out = c.where(leaf)
    b = quad_bounds(F.col("cell_id"), box)
    return out.select("cell_id", F.col("depth").cast("int"), b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax"), F.col("n").cast("long"))


def assign_to_quad_cells(points: DataFrame, cells: DataFrame, box, x: str = "x", y: str = "y") -> DataFrame:
    """Add to each point the ``cell_id`` of the quadrant leaf it falls in, null outside ``box``.

    ``cells`` are the leaves that hold points (``quad_cells``), read from a
    stored table; the empty leaves beside them follow from their ids."""
    splits = cells.where("cell_id != ''").select(F.explode(F.expr("transform(sequence(0, length(cell_id) - 1), d -> substring(cell_id, 1, d))")).alias("cell_id")).distinct()
    children = splits.select(F.explode(F.expr("transform(array('0', '1', '2', '3'), q -> concat(cell_id, q))")).alias("cell_id"))
    root = cells.sparkSession.createDataFrame([("",)], "cell_id string")
    leaves = children.union(root).join(splits, "cell_id", "left_anti")
    depths = sorted(r[0] for r in leaves.select(F.length("cell_id")).distinct().collect())
    x0, y0, x1, y1 = box
    within = (F.col(x) >= x0) & (F.col(x) <= x1) & (F.col(y) >= y0) & (F.col(y) <= y1)
    paths = quad_paths(points.where(within), box, max(1, *depths), x, y)
    keyed = paths.withColumn("_depth", F.explode(F.array(*[F.lit(d) for d in depths]))).withColumn("cell_id", F.expr("substring(path, 1, _depth)"))
    inside = keyed.join(leaves, "cell_id").select(*points.columns, "cell_id")
    return inside.unionByName(points.where(~within).withColumn("cell_id", F.lit(None).cast("string")))


def _checkpoint(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Cut lineage by writing to the shared checkpoint folder."""
    path = new_table_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _medians(pts: DataFrame, cells: dict[str, tuple], axis: str) -> dict[str, tuple[float, int]]:
    """Split value of each cell, the ceil(n / 2)-th smallest of its ``axis``, and how many points lie below it.

    Each pass counts the values between the bounds known so far in
    HISTOGRAM_BINS bins and goes on with the bin that holds the median, until
    that bin holds a single value. So no task ranks or gathers values.
    """
    found = {}
    low_high = slice(2, 5, 2) if axis == "x" else slice(3, 6, 2)
    open_cells = [(k, *c[low_high], -(-c[6] // 2), 0) for k, c in cells.items()]
    while open_cells:
        found |= {cid: (lo, below) for cid, lo, hi, _, below in open_cells if lo == hi}
        open_cells = [c for c in open_cells if c[1] < c[2]]
        if not open_cells:
            break
        at = pts.sparkSession.createDataFrame(open_cells, "cell_id string, _lo double, _hi double, _k long, _below long")
        within = pts.join(F.broadcast(at), "cell_id").where(F.col(axis).between(F.col("_lo"), F.col("_hi")))
        step = F.floor((F.col(axis) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * (HISTOGRAM_BINS - 1))
        bins = within.groupBy("cell_id", "_k", "_below", step.alias("_bin")).agg(F.sum("w").alias("_w"), F.min(axis).alias("_lo"), F.max(axis).alias("_hi"))
        before = F.sum("_w").over(Window.partitionBy("cell_id").orderBy("_bin")) - F.col("_w")
        held = bins.withColumn("_before", before).where((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_w") >= F.col("_k")))
        open_cells = [tuple(r) for r in held.select("cell_id", "_lo", "_hi", F.col("_k") - F.col("_before"), F.col("_below") + F.col("_before")).collect()]
    return found


def _halves(cell: tuple, split: float, below: int) -> list[tuple]:
    """The two cells that a cell is cut into at ``split``, x at even depth and y at odd depth."""
    cid, depth, xa, ya, xb, yb, n = cell
    if depth % 2 == 0:
        return [(cid + "0", depth + 1, xa, ya, split, yb, below), (cid + "1", depth + 1, split, ya, xb, yb, n - below)]
    return [(cid + "0", depth + 1, xa, ya, xb, split, below), (cid + "1", depth + 1, xa, split, xb, yb, n - below)]


def _split_within(cell: tuple, x: np.ndarray, y: np.ndarray, w: np.ndarray, capacity: int, max_depth: int) -> list[tuple]:
    """All leaves below one cell, from its distinct places and how many points lie at each."""
    leaves, todo = [], [(cell, np.arange(len(x)))]
    while todo:
        cell, rows = todo.pop()
        if cell[6] <= capacity or cell[1] >= max_depth:
            leaves.append(cell)
            continue
        values = (x if cell[1] % 2 == 0 else y)[rows]
        order = np.argsort(values)
        split = values[order][np.searchsorted(np.cumsum(w[rows][order]), -(-cell[6] // 2))]
        low = values < split
        todo += zip(_halves(cell, float(split), int(w[rows][low].sum())), (rows[low], rows[~low]))
    return leaves


def kdb_cells(spark: SparkSession, points: DataFrame, box, capacity: int = 1000, max_depth: int = 16, task_rows: int = TASK_ROWS) -> DataFrame:
    """Recursive median splits, x at even depth and y at odd depth: (cell_id, depth, bounds, n).

    Returns all leaves, which tile ``box``; ``n`` is 0 where one holds no point.

    Points are collapsed to distinct places first. A cell of more than
    ``task_rows`` places is split by Spark, one level at a time; one task then
    splits each smaller cell down to its leaves. Only the splits, at most
    2^max_depth of them, are kept as rows here, as a partitioner's bounds are.
    """
    pts = stored(points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w")).withColumn("cell_id", F.lit("")), "kdb_points")
    cells = {"": ("", 0, *map(float, box), 0)}
    done, parts = [], []
    while cells:
        sizes = {r["cell_id"]: (r["n"], r["places"]) for r in pts.groupBy("cell_id").agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("places")).collect()}
        cells = {k: (*c[:6], sizes.get(k, (0, 0))[0]) for k, c in cells.items()}
        done += [c for c in cells.values() if c[6] <= capacity or c[1] >= max_depth]
        cells = {k: c for k, c in cells.items() if c[6] > capacity and c[1] < max_depth}
        fitting = {k: c for k, c in cells.items() if sizes[k][1] <= task_rows}
        if fitting:
            parts.append(pts.join(F.broadcast(spark.createDataFrame(list(fitting.values()), CELL_SCHEMA)), "cell_id"))
        cells = {k: c for k, c in cells.items() if k not in fitting}
        if not cells:
            break
        axis = "xy"[next(iter(cells.values()))[1] % 2]
        splits = _medians(pts, cells, axis)
        at = spark.createDataFrame([(k, s) for k, (s, _) in splits.items()], "cell_id string, _split double")
        side = F.when(F.col(axis) < F.col("_split"), "0").otherwise("1")
        pts = stored(pts.join(F.broadcast(at), "cell_id").select("x", "y", "w", F.concat("cell_id", side).alias("cell_id")), "kdb_points")
        cells = {half[0]: half for k, c in cells.items() for half in _halves(c, *splits[k])}

    def finish(table: pa.Table) -> pa.Table:
        cell = tuple(table[c][0].as_py() for c in CELL_COLUMNS)
        leaves = _split_within(cell, *(table[c].to_numpy() for c in ("x", "y", "w")), capacity, max_depth)
        return pa.table(dict(zip(CELL_COLUMNS, map(list, zip(*leaves))))).cast(CELL_ARROW)

    leaves = spark.createDataFrame(done, CELL_SCHEMA)
    for part in parts:
        leaves = leaves.unionByName(part.groupBy("cell_id").applyInArrow(finish, CELL_SCHEMA))
    return leaves


def _flat_neighbour(cells: DataFrame, axis: str, other: str, edge: float) -> DataFrame:
    """Add ``_open_<axis>``: a cell of no width on the outer edge takes that edge from this cell."""
    low, high = F.col(f"{other}min"), F.col(f"{other}max")
    flat = cells.where((F.col(f"{axis}min") == edge) & (F.col(f"{axis}max") == edge)).select(F.col(f"{axis}max").alias("_edge"), low.alias("_low"), high.alias("_high"))
    overlap = (F.greatest(low, "_low") < F.least(high, "_high")) | ((low == high) & (low >= F.col("_low")) & (low <= F.col("_high"))) | ((F.col("_low") == F.col("_high")) & (F.col("_low") >= low) & (F.col("_low") <= high))
    met = cells.where(F.col(f"{axis}min") < F.col(f"{axis}max")).join(flat, (F.col(f"{axis}max") == F.col("_edge")) & overlap, "left_semi").select("cell_id", F.lit(True).alias("_met"))
    return cells.join(met, "cell_id", "left").withColumn(f"_open_{axis}", F.coalesce("_met", F.lit(False))).drop("_met")


def assign_to_cells(points: DataFrame, cells: DataFrame, box, x: str = "x", y: str = "y") -> DataFrame:
    """Bucket points by a tiling cell table (half-open boxes, closed at the
    outer box's upper edges); points outside ``box`` get a null cell_id. Where
    a split lies on that edge, the edge belongs to the flat cell beyond it."""
    from tessella.operators import join as J

    X1, Y1 = box[2], box[3]
    ctab = cells.select("cell_id", "xmin", "ymin", "xmax", "ymax")
    ctab = _flat_neighbour(_flat_neighbour(ctab, "x", "y", X1), "y", "x", Y1)
    pairs = J.join_points_to_boxes(points, ctab, x=x, y=y)
    half_open = ((F.col(x) < F.col("xmax")) | ((F.col("xmax") == X1) & ~F.col("_open_x"))) & ((F.col(y) < F.col("ymax")) | ((F.col("ymax") == Y1) & ~F.col("_open_y")))
    keep = [c for c in points.columns]
    inside = pairs.where(half_open).select(*keep, "cell_id")
    x0, y0, x1, y1 = box
    outside = points.where(~((F.col(x) >= x0) & (F.col(x) <= x1) & (F.col(y) >= y0) & (F.col(y) <= y1))).withColumn("cell_id", F.lit(None).cast("string"))
    return inside.unionByName(outside)


def global_positions(df: DataFrame, order: list, partitions: int) -> DataFrame:
    """0-based position of every row in the total order ``order``.

    Rows are range-partitioned and sorted; each partition's row numbers are
    offset by the sizes of the partitions before it (a table of one row per
    partition). No task ever sees more than its own range.
    """
    r = df.repartitionByRange(partitions, *order).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*order)
    # Stored once: positions and partition sizes must come from the same ranges.
    r = _checkpoint(df.sparkSession, r.withColumn("_rn", F.row_number().over(w) - 1), "ranged_rows")
    sizes = r.groupBy("_pid").agg(F.count(F.lit(1)).alias("_sz"))
    offs = sizes.withColumn("_off", F.coalesce(F.sum("_sz").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return r.join(F.broadcast(offs.select("_pid", "_off")), "_pid").withColumn("_pos", F.col("_off") + F.col("_rn")).drop("_pid", "_rn", "_off")


def str_cells(points: DataFrame, strips: int = 8, slots: int = 8, partitions: int = 16) -> DataFrame:
    """Sort-tile-recursive leaves: x strips of equal count, each cut by y."""
    n = points.count()
    if n == 0:
        return points.sparkSession.createDataFrame([], "cell_id int, xmin double, ymin double, xmax double, ymax double, n bigint")
    q = -(-n // strips)
    p = global_positions(points, ["x", "y", "trip_id", "received_at"], partitions).withColumn("_strip", F.floor(F.col("_pos") / q).cast("int"))
    sizes = p.groupBy("_strip").agg(F.count(F.lit(1)).alias("_m"))
    p = p.drop("_pos")
    p2 = global_positions(p, ["_strip", "y", "x", "trip_id", "received_at"], partitions)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_m").over(Window.orderBy("_strip").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    p2 = p2.join(F.broadcast(starts), "_strip")
    slot = F.floor((F.col("_pos") - F.col("_start")) / F.ceil(F.col("_m") / slots)).cast("int")
    p2 = p2.withColumn("cell_id", F.col("_strip") * slots + slot)
    return p2.groupBy("cell_id").agg(
        F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax"), F.count(F.lit(1)).alias("n")
    )


def z_key(x: str, y: str, box, bits: int = 16) -> F.Column:
    """Morton key interleaving grid bits: gx bit b at 2b, gy bit b at 2b+1;
    null outside ``box``."""
    x0, y0, x1, y1 = box
    full = (1 << bits) - 1
    gx = F.least(F.lit(full), F.floor((F.col(x) - F.lit(x0)) / F.lit(round(x1 - x0, 9)) * F.lit(1 << bits))).cast("long")
    gy = F.least(F.lit(full), F.floor((F.col(y) - F.lit(y0)) / F.lit(round(y1 - y0, 9)) * F.lit(1 << bits))).cast("long")
    inside = (F.col(x) >= x0) & (F.col(x) <= x1) & (F.col(y) >= y0) & (F.col(y) <= y1)

    def spread(v: F.Column) -> F.Column:
        # Move bit b of a 16-bit value to bit 2b (shift-and-mask Morton step).
        v = v.bitwiseAND(F.lit(0xFFFF))
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
        return v

    z = spread(gx).bitwiseOR(F.shiftleft(spread(gy), 1))
    return F.when(inside, z)


def file_count(rows: int, parallelism: int) -> int:
    """Files for a stored layer: enough to keep all cores busy, none over ROWS_PER_FILE."""
    return max(1, parallelism, -(-rows // ROWS_PER_FILE))


def write_clustered(df: DataFrame, path: str, key: str = "z_key", partitions: int = 16, tie: str | None = None) -> None:
    """Store a layer range-partitioned and sorted by ``key`` (nulls last), so
    each file and row group covers a narrow key range and its min/max
    statistics let range filters skip the rest. ``tie`` (a row id) breaks
    equal keys, so a hot key or the null keys spread over several ranges
    instead of one task."""
    order = [F.col(key).asc_nulls_last()] + ([F.col(tie)] if tie else [])
    df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def row_group_boxes(layer: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row per row group of a stored layer: file, rows, and the box that its statistics give.

    Tasks read the footers, so a layer of many files is no burden to one machine.
    """
    files = layer.sparkSession.createDataFrame([(f,) for f in layer.inputFiles()], "file string")

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file in batch["file"].to_pylist():
                store, path = open_store(unquote(file))
                with store.open_input_file(path) as f:
                    footer = pq.read_metadata(f)
                place = {footer.schema.column(i).name: i for i in range(footer.num_columns)}
                for g in range(footer.num_row_groups):
                    group = footer.row_group(g)
                    sx, sy = (group.column(place[c]).statistics for c in (x, y))
                    rows.append({"file": file, "rows": group.num_rows, "xmin": sx.min, "ymin": sy.min, "xmax": sx.max, "ymax": sy.max})
            yield pa.RecordBatch.from_pylist(rows, ROW_GROUPS)

    return files.mapInArrow(footers, "file string, rows long, xmin double, ymin double, xmax double, ymax double")
