"""Tables for publication that expose no single cab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.text import decimal_or_null
from tessella.session import stored
from tessella.sources import layers as L
from tessella.streaming.merge import latest_version

#: The places of a flow, as cells whose side halves with each level.
ENDS = {"from_x": "pickup_lon", "from_y": "pickup_lat", "to_x": "dropoff_lon", "to_y": "dropoff_lat"}


def private_trip_flows(spark: SparkSession, sf_dir: str, finest: int = 9, coarsest: int = 1, fewest_cabs: int = 10) -> DataFrame:
    """Trips between areas by hour of day, each flow shared by at least ``fewest_cabs`` cabs.

    Flows start at cells of 1 / 2^``finest`` degrees. Trips whose flow too few
    cabs share go on to cells twice as wide, where only such trips count.
    What is left after the coarsest level is withheld.
    """
    trips = latest_version(L.read_table(spark, sf_dir, "trips")).where(F.col("pickup_at").isNotNull())
    places = trips.select("medallion", F.hour("pickup_at").alias("hour"), *(decimal_or_null(text).alias(c) for c, text in ENDS.items()))
    within = places.where(L.in_box("from_x", "from_y", L.CITY_BOX) & L.in_box("to_x", "to_y", L.CITY_BOX))
    cells = within.select("medallion", "hour", *(F.floor(F.col(c) * 2**finest).cast("int").alias(c) for c in ENDS))
    flow = [*ENDS, "hour"]
    # One row per flow and cab, so cabs are counted without a distinct.
    left = stored(cells.groupBy(*flow, "medallion").agg(F.count("*").alias("trips")), "flow_cabs")
    released = []
    for level in range(finest, coarsest - 1, -1):
        flows = left.groupBy(*flow).agg(F.sum("trips").alias("trips"), F.count("*").alias("cabs")).where(F.col("cabs") >= fewest_cabs)
        flows = stored(flows.select(F.lit(level).alias("level"), *flow, "trips", "cabs"), "flows")
        released.append(flows)
        if level > coarsest:
            wider = [F.shiftright(c, 1).alias(c) for c in ENDS]
            left = left.join(flows, flow, "left_anti").groupBy(*wider, "hour", "medallion").agg(F.sum("trips").alias("trips"))
            left = stored(left, "flow_cabs")
    for flows in released[1:]:
        released[0] = released[0].unionByName(flows)
    return released[0]
