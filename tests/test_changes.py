"""Trends over the years, late corrections, and fields put on and off the grid."""

import datetime as dt
import math
from itertools import combinations
from statistics import median

import pytest

from canicula.functions import CUBE_FILL_VALUE
from canicula.plans.changes import event_day_changes, trends
from canicula.plans.cube import metric_chunks, on_grid, regrid

PUBLISHED = dt.datetime(2024, 6, 1)
EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1)


@pytest.mark.parametrize("counts", [
    {2006: 0, 2007: 3, 2008: 3, 2009: 7}, {2006: 5, 2009: 1, 2011: 1, 2012: 0, 2015: 0}, {2006: 4, 2007: 4, 2008: 4}, {2006: 1, 2015: 2}])
def test_trend_of_all_pairs(spark, counts):
    yearly = spark.createDataFrame([(1, y, n) for y, n in counts.items()] + [(2, 2006, 9)], "cell int, year int, n long")
    (row,) = trends(yearly, ["cell"]).collect()  # the second cell has one year only
    pairs = list(combinations(sorted(counts.items()), 2))
    s = sum((b > a) - (b < a) for (_, a), (_, b) in pairs)
    n, groups = len(counts), [list(counts.values()).count(c) for c in set(counts.values())]
    v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in groups)) / 18
    assert (row.cell, row.years, row.s) == (1, n, s)
    assert row.slope == pytest.approx(median((b - a) / (y - x) for (x, a), (y, b) in pairs))
    assert row.z == pytest.approx((s - math.copysign(1, s)) / math.sqrt(v) if s else 0)


def observations(spark, values, late):
    start = dt.datetime(2010, 1, 1)
    rows = [(1, 0.0, 0.0, start + dt.timedelta(d), EARLY, v) for d, v in enumerate(values)]
    rows += [(1, 0.0, 0.0, start + dt.timedelta(d), LATE, v) for d, v in late.items()]
    return spark.createDataFrame(rows, "member_id int, lat double, lon double, time timestamp_ntz, loaded_at timestamp_ntz, t double")


def test_corrections_add_remove_and_change_event_days(spark):
    values = [0.0] * 20
    values[2:6], values[10:12] = [9.0] * 4, [9.0] * 2
    # Day 4 turns out missing, which ends the first event; day 12 is hot after all.
    raw = observations(spark, values, {4: None, 12: 9.5})
    changes = {r.date.day - 1: (r.change, r.old_value, r.new_value) for r in event_day_changes(raw, "t", PUBLISHED, p=0.75).collect()}
    assert changes == {**{d: ("removed", 9.0, None) for d in range(2, 6)}, 10: ("added", None, 9.0), 11: ("added", None, 9.0),
                       12: ("added", None, 9.5)}
    corrected = event_day_changes(observations(spark, values, {3: 9.5}), "t", PUBLISHED, p=0.75).collect()
    assert [(r.change, r.old_value, r.new_value) for r in corrected] == [("changed", 9.0, 9.5)]
    # A series that arrives late as a whole has no old percentile.
    new = event_day_changes(raw.where("false").union(observations(spark, [], {0: 1.0, 1: 1.0, 2: 1.0})), "t", PUBLISHED).collect()
    assert [(r.change, r.old_quant, r.new_quant) for r in new] == [("added", None, 1.0)] * 3


def grid(spark):
    rows = [("member_id", 0, 1.0), ("member_id", 1, 7.0)]
    rows += [("lat", i, -90 + i * 180 / 383) for i in range(384)] + [("lon", i, i * 0.625) for i in range(576)]
    return spark.createDataFrame(rows, "axis string, position int, value double").checkpoint()


def test_an_even_field_stays_even_and_covers_the_globe(spark):
    axes = grid(spark)
    rows = axes.where("axis = 'lat'").selectExpr("value AS lat").crossJoin(axes.where("axis = 'lon'").selectExpr("value AS lon")) \
        .selectExpr("'t' AS var_name", "1 AS member_id", "DATE'2010-01-01' AS time", "lat", "lon", "287.3D AS value")
    boxes = regrid(rows, axes).collect()
    assert len(boxes) == 72 * 144
    assert {r.mean_value for r in boxes} == {287.3}
    assert all(r.coverage == pytest.approx(1) for r in boxes)


def test_a_cell_on_the_zero_meridian_counts_on_both_sides(spark):
    rows = spark.createDataFrame([("t", 1, dt.date(2010, 1, 1), 180 / 383 * 193 - 90, 0.0, 5.0)],
                                 "var_name string, member_id int, time date, lat double, lon double, value double")
    boxes = regrid(rows, grid(spark)).collect()
    assert sorted((r.box_lat, r.box_lon) for r in boxes) == [(0.0, 0.0), (0.0, 357.5)]
    assert boxes[0].coverage == pytest.approx(boxes[1].coverage)
    with pytest.raises(ValueError):
        regrid(rows, grid(spark), step=7.0)


def test_metrics_keep_their_places_and_others_are_reported(spark):
    lat = [-90 + i * 180 / 383 for i in (0, 9, 15)]
    metrics = spark.createDataFrame(
        [(7, lat[0], 0.0, 1), (7, lat[1], 5.0, 2), (7, lat[2], 9.375, 3), (7, 0.1, 0.0, 4), (8, lat[0], 0.0, 5)],
        "member_id int, lat double, lon double, frequency long")
    placed = on_grid(metrics, grid(spark)).checkpoint()
    lost = "member_id_pos IS NULL OR lat_pos IS NULL OR lon_pos IS NULL"
    assert {r.frequency for r in placed.where(lost).collect()} == {4, 5}
    chunks = metric_chunks(placed.where(f"NOT ({lost})"), ("frequency",)).collect()
    found = {(r.chunk_m, 8 * r.chunk_y + k // 8, 8 * r.chunk_x + k % 8, v) for r in chunks for k, v in enumerate(r["values"]) if v != CUBE_FILL_VALUE}
    assert found == {(1, 0, 0, 1.0), (1, 9, 8, 2.0), (1, 15, 15, 3.0)}
    assert len(chunks) == 2 and all(len(r["values"]) == 64 for r in chunks)
