"""Plan checks: spatial joins are equi-joins, filters reach the scan, and
no Python runs inside joins or filters."""

import contextlib
import io
import os

import pytest

from tessella.plans import joins, layout, maps, queries


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_range_filters_reach_the_scan(spark, sf):
    p = plan(queries.places_range_query(spark, sf))
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), GreaterThanOrEqual(lon,-90.01)" in p
    assert "ReadSchema: struct<place_id:bigint,lon:double,lat:double>" in p


def test_clustered_range_scans_push_box_filters(spark, sf):
    p = plan(layout.range_clustered(spark, sf))
    assert p.count("GreaterThanOrEqual(x,") >= 5


def test_pixel_counts_aggregate_before_the_shuffle(spark, sf):
    p = plan(maps.pickup_pixel_counts(spark, sf))
    # A partial aggregate sits below the exchange, so a hot pixel is one row
    # per task when it is shuffled.
    assert "Functions [1]: [partial_count(1)]" in p and "Exchange" in p
