import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tessella.plans import loading
from tessella.session import new_table_path
from tessella.sources import layers as L
from tests import brute


def test_daily_grid_sums_up_all_points_and_keeps_other_days(spark, data_root):
    sf, table, part = f"{data_root}/sf0.01", new_table_path(spark, "lst"), new_table_path(spark, "one_day")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in loading.lst_daily_grid(spark, sf, table).collect()}
    days = {g.granule.strip().lower(): (g.acquired_at.date(), g.day_night) for g in brute.table(sf, "granules").itertuples()}
    want = defaultdict(list)
    for p in loading.swath_to_points(spark, sf).collect():
        want[(*days[p.granule.strip().lower()], math.floor(8 * p.lon), math.floor(8 * p.lat))].append(p.lst)
    for cell, values in want.items():
        seen = [0.02 * v for v in values if v]
        assert got.pop(cell) == (len(values), len(seen), pytest.approx(sum(seen) / len(seen)) if seen else None)
    assert not got

    day = min(d for d, _ in days.values())
    for name in ("granules", "swath_rows"):
        rows = L.read_table(spark, sf, name)
        (rows.where(F.to_date("acquired_at") == day) if name == "granules" else rows.withColumn("samples", F.when(F.col("variable") == "LST", F.transform("samples", lambda v: v * 0)).otherwise(F.col("samples")))).write.parquet(f"{part}/{name}.parquet")
    again = loading.lst_daily_grid(spark, part, table).groupBy("day").agg(F.sum("points"), F.sum("observations")).collect()
    assert {r[0] for r in again} == {c[0] for c in want}
    assert all((r[2] == 0) == (r[0] == day) for r in again)
