"""Jobs on areas and their borders: crosswalks, merged outlines, roads cut at borders, neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import geometry as G
from tessella.operators import borders as B
from tessella.operators import join as J
from tessella.session import stored
from tessella.sources import layers as L


def zip_county_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What share of each zip rectangle's area lies in each county, for moving figures between the two."""
    box = ("xmin", "ymin", "xmax", "ymax")
    zips = L.zip_rectangles(L.read_table(spark, sf_dir, "zip_boxes")).where("xmax > xmin and ymax > ymin")
    counties = L.county_shapes(L.read_table(spark, sf_dir, "counties"))
    left = zips.select("zcta", *(F.col(c).alias(f"l_{c}") for c in box))
    right = counties.select("geoid", "parts", *(F.col(c).alias(f"r_{c}") for c in box))
    common = J.box_pairs(left, right, J.choose_cell_size(counties)).withColumn("overlap_area", B.clipped_area(F.col("parts"), *(F.col(f"l_{c}") for c in box)))
    share = F.col("overlap_area") / ((F.col("l_xmax") - F.col("l_xmin")) * (F.col("l_ymax") - F.col("l_ymin")))
    return common.select("zcta", "geoid", "overlap_area", share.alias("share")).where("share > 0.000001")


def state_outlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County polygons merged into state polygons, with area, length of the boundary and outline."""
    counties = stored(L.county_shapes(L.read_table(spark, sf_dir, "counties"), "statefp").select("geoid", "statefp", "parts"), "county_parts")
    merged = B.merged_outlines(counties, "statefp").join(counties.groupBy("statefp").agg(F.count("*").alias("counties")), "statefp")
    kind = F.when(F.size("parts") > 1, "MULTIPOLYGON").otherwise("POLYGON")
    return merged.select(
        "statefp", "counties", F.size("parts").alias("parts"), "area", "boundary_length",
        *(v.alias(k) for k, v in G.bbox_cols(G.vertices_of(F.col("parts"))).items()), G.polygon_wkt(kind, F.col("parts")).alias("outline_wkt"))


def county_road_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kilometres of road in each county by road class, every line cut at the county borders."""
    # Cutting a road is much work for its few bytes, so the roads are dealt to all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    roads = L.road_lines(L.read_table(spark, sf_dir, "roads").repartition(tasks, "road_id"), "mtfcc")
    counties = stored(L.county_shapes(L.read_table(spark, sf_dir, "counties")).select("geoid", "edges", "xmin", "ymin", "xmax", "ymax"), "county_edges")
    km = B.lengths_in_shapes(roads, counties, ["road_id", "mtfcc"], "geoid")
    return km.groupBy("geoid", "mtfcc").agg(F.count("*").alias("roads"), F.sum("km").alias("length_km"))


def county_place_autocorrelation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Local Moran's I of place density: which counties resemble or differ from those they share a border with."""
    counties = stored(L.county_shapes(L.read_table(spark, sf_dir, "counties")), "county_shapes")
    places = L.place_points(L.read_table(spark, sf_dir, "places"))
    counts = J.count_points_in_shapes(places, counties, "geoid", keep_empty=True, out="places")
    dense = stored(counts.join(counties.select("geoid", G.polygon_area(F.col("parts")).alias("area")), "geoid").select("geoid", "places", (F.col("places") / F.col("area")).alias("density")), "county_density")
    mean, spread, least, most = dense.agg(F.avg("density"), F.stddev_pop("density"), F.min("density"), F.max("density")).first()
    z = F.lit(None).cast("double") if not spread or least == most else (F.col("density") - mean) / spread
    scored = dense.withColumn("z", z)
    near = B.neighbours(counties, "geoid").join(scored.select(F.col("geoid").alias("other"), F.col("z").alias("near_z")), "other")
    lags = near.groupBy("geoid").agg(F.count("*").cast("int").alias("neighbours"), F.avg("near_z").alias("lag"))
    found = scored.join(lags, "geoid", "left").withColumn("neighbours", F.coalesce("neighbours", F.lit(0)))
    return found.select("geoid", "places", "density", "neighbours", "z", "lag", (F.col("z") * F.col("lag")).alias("local_i"))
