import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessella.operators.layout import assign_to_cells, assign_to_quad_cells, global_positions
from tessella.operators.raster import Grid
from tessella.plans import layout, maps
from tessella.session import new_table_path
from tessella.sources import layers as L
from tessella.sources.shapefile import read_shapefiles, write_shapefiles
from tessella.streaming.merge import committed_batches, compact, merge_batch, read_merged

SCHEMA = "trip_id long, fare double, received_at long"


def test_no_batch_can_lose_stored_trips(spark):
    table = new_table_path(spark, "merge_test")
    merge_batch(table, spark.createDataFrame([(i, 1.0, 1) for i in range(1000)], SCHEMA), 0)
    merge_batch(table, spark.createDataFrame([(i, 2.0, 2, "new") for i in range(950, 1050)], SCHEMA + ", note string"), 1)
    got = read_merged(spark, table, SCHEMA)
    assert got.count() == 1050 and got.where("note = 'new' and fare = 2").count() == 100

    @F.udf("double")
    def stop(x):
        raise RuntimeError("stopped")

    broken = spark.createDataFrame([(1, 9.0, 9)], SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        merge_batch(table, broken.withColumn("fare", stop("fare")), 2)
    assert committed_batches(table) == {0, 1} and read_merged(spark, table, SCHEMA).count() == 1050
    merge_batch(table, broken, 2)
    target = new_table_path(spark, "merge_test")
    compact(spark, table, target, SCHEMA)
    assert sorted(map(str, read_merged(spark, target, SCHEMA).collect())) == sorted(map(str, read_merged(spark, table, SCHEMA).collect()))
    assert committed_batches(target) == {2}


def test_every_zip_on_the_map_has_a_pixel(spark, data_root):
    grid: Grid = maps.US_GRID
    drawn = {r.zcta for r in maps._zip_fill_pixels(spark, f"{data_root}/sf0.01", grid, keep_key=True).select("zcta").distinct().collect()}
    rects = L.zip_rectangles(L.read_table(spark, f"{data_root}/sf0.01", "zip_boxes"))
    inside = rects.where(f"xmax >= {grid.xmin} and xmin <= {grid.xmax} and ymax >= {grid.ymin} and ymin <= {grid.ymax}")
    assert drawn == {r.zcta for r in inside.collect()}


def test_a_split_on_the_outer_edge_keeps_one_cell_a_point(spark):
    cells = spark.createDataFrame([("a", 0.0, 0.0, 1.0, 2.0), ("b", 1.0, 0.0, 1.0, 2.0)], "cell_id string, xmin double, ymin double, xmax double, ymax double")
    points = spark.createDataFrame([(1, 1.0, 1.0), (2, 0.5, 2.0), (3, 1.0, 2.0), (4, 3.0, 1.0)], "id long, x double, y double")
    assert sorted((r.id, r.cell_id) for r in assign_to_cells(points, cells, (0.0, 0.0, 1.0, 2.0)).collect()) == [(1, "b"), (2, "a"), (3, "b"), (4, None)]


def test_positions_do_not_depend_on_a_shared_shuffle(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("x"), "id")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_positions(rows, ["x", "id"], 7).orderBy("x", "id").select("_pos").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r._pos for r in got] == list(range(5000))


def test_quad_cells_take_the_points_they_count(spark, data_root):
    d = f"{data_root}/sf0.01"
    path = new_table_path(spark, "quad_test")
    layout.cells_quad(spark, d).write.parquet(path)
    cells = spark.read.parquet(path)
    pickups = L.pickups(L.read_table(spark, d, "trips"))
    got = assign_to_quad_cells(pickups, cells, layout.BOX).groupBy("cell_id").count()
    assert {(r.cell_id, r["count"]) for r in got.where("cell_id is not null").collect()} == {(r.cell_id, r.n) for r in cells.collect()}
    assert layout.cells_quad_assign(spark, d).count() == L.dropoffs(L.read_table(spark, d, "trips")).count()


def test_shapefiles_keep_text_that_their_fields_cannot_hold(spark):
    # Names made up for the test: too long in bytes, padded, empty and missing.
    names = ["é" * 300, " padded ", "", None, "plain"]
    ring = [[[(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (0.0, 0.0)]]]
    layer = spark.createDataFrame([(10**i, n, ring) for i, n in enumerate(names)], "id long, name string, parts array<array<array<struct<x: double, y: double>>>>")
    folder = new_table_path(spark, "shapefile_test")
    write_shapefiles(layer, folder, [("id", "N", 3), ("name", "C", 254)]).collect()
    back = read_shapefiles(spark, folder, StructType.fromDDL("id long, name string"))
    assert {(r.id, r.name) for r in back.collect()} == {(10**i, n) for i, n in enumerate(names)}
