"""Hand-computed cases and edge cases of event detection, on small rows the
tests build (including NULL, NaN, repeated and out-of-order rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canicula.operators.events import FixedThresholds, Percentiles, ThresholdTable
from canicula.plans.extremes import find_extremes
from canicula.sources.observations import daily_values

SCHEMA = "member_id INT, lat DOUBLE, lon DOUBLE, time TIMESTAMP_NTZ, trefhtmx DOUBLE, loaded_at TIMESTAMP_NTZ"
LOAD = dt.datetime(2024, 1, 1)


def raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def day(n, base=dt.datetime(2006, 7, 1)):
    return base + dt.timedelta(days=n - 1)


def two_cells(spark):
    a = [30, 35, 36, 37, 30, 36, 36, 30, 35, 35]
    b = [38, 30, 36, 36, 38, 38, 30, 40, 40, 40]
    rows = [(1, 30.0, 110.0, day(i + 1), float(v), LOAD) for i, v in enumerate(a)]
    rows += [(1, 30.0, 120.0, day(i + 11), float(v), LOAD) for i, v in enumerate(b)]
    return daily_values(raw(spark, rows), "trefhtmx")


def events(df):
    return sorted((r.lon, r.time_list.day, r.group_id, r.single_event_dur, r.quant)
                  for r in df.collect())


def test_fixed_threshold_case(spark):
    ev = find_extremes(two_cells(spark), FixedThresholds((35.0,)))
    got = events(ev)
    starts = {(lon, g, n) for lon, _, g, n, _ in got}
    assert starts == {(110.0, 1, 3), (120.0, 5, 4), (120.0, 6, 3)}
    m = {r.lon: r for r in ev.select("lon", "frequence", "total_duration", "mean_climate_index").distinct().collect()}
    assert (m[110.0].frequence, m[110.0].total_duration, m[110.0].mean_climate_index) == (1, 3, 36.0)
    assert (m[120.0].frequence, m[120.0].total_duration) == (2, 7)
    assert m[120.0].mean_climate_index == pytest.approx(268 / 7)


def test_percentile_cases(spark):
    half = events(find_extremes(two_cells(spark), Percentiles((0.5,))))
    assert {(lon, g, q) for lon, _, g, _, q in half} == {(110.0, 1, 35.0), (120.0, 6, 38.0)}
    high = events(find_extremes(two_cells(spark), Percentiles((0.98,))))
    assert {(lon, g, q) for lon, _, g, _, q in high} == {(120.0, 2, 40.0)}


def test_indexed_threshold_table_matches_separate_runs(spark):
    daily = two_cells(spark)
    schema = "lat DOUBLE, lon DOUBLE, ci INT, quant DOUBLE"
    # Cell 120 has no threshold at index 1, so it gets no events there.
    table = spark.createDataFrame([(30.0, 110.0, 0, 35.0), (30.0, 120.0, 0, 38.0),
                                   (30.0, 110.0, 1, 30.0)], schema)
    both = find_extremes(daily, ThresholdTable(table, keys=("lat", "lon"), index="ci", count=2))
    cols = ["ci", "lon", "time_list", "quant", "group_id", "single_event_dur", "frequence", "total_duration"]
    got = sorted(both.select(*cols).collect())
    expected = []
    for i in (0, 1):
        one = table.where(F.col("ci") == i).drop("ci")
        ev = find_extremes(daily, ThresholdTable(one, keys=("lat", "lon"))).withColumn("ci", F.lit(i))
        expected += ev.select(*cols).collect()
    assert got == sorted(expected)
    assert {r.ci for r in got} == {0, 1}
    assert not [r for r in got if r.ci == 1 and r.lon == 120.0]


def test_interpolation(spark):
    df = raw(spark, [(1, 0.0, 0.0, day(i), v, LOAD) for i, v in ((1, 100.0), (2, 200.0), (3, 300.0))])
    d = daily_values(df, "trefhtmx")
    q = d.groupBy().agg(F.percentile("value", [0.3, 0.6]).alias("q")).first().q
    assert q == [160.0, 220.0]


def series(spark, values, start=day(1), member=1, lon=0.0, when=None):
    rows = []
    for i, v in enumerate(values):
        t = when[i] if when else start + dt.timedelta(days=i)
        if t is None:
            continue
        rows.append((member, 0.0, lon, t, v, LOAD))
    return rows


def count_events(spark, rows, threshold=10.0, calendar="gregorian"):
    d = daily_values(raw(spark, rows), "trefhtmx")
    ev = find_extremes(d, FixedThresholds((threshold,)), calendar=calendar)
    return ev.select("member_id", "lon", "group_id").distinct().count()


def test_gap_breaks_run(spark):
    rows = series(spark, [20.0, 20.0, None, 20.0, 20.0])
    rows = [r for r in rows if r[4] is not None]
    assert count_events(spark, rows) == 0


def test_null_and_nan_break_run(spark):
    assert count_events(spark, series(spark, [20.0, 20.0, None, 20.0])) == 0
    assert count_events(spark, series(spark, [20.0, 20.0, float("nan"), 20.0])) == 0
    assert count_events(spark, series(spark, [20.0, 20.0, 9.969209968386869e36, 20.0])) == 0


def test_member_boundary(spark):
    rows = series(spark, [20.0, 20.0], member=1) + series(spark, [20.0, 20.0], start=day(3), member=2)
    assert count_events(spark, rows) == 0


def test_time_of_day_does_not_matter(spark):
    times = [dt.datetime(2006, 7, 1, 23), dt.datetime(2006, 7, 2, 1), dt.datetime(2006, 7, 3, 12)]
    assert count_events(spark, series(spark, [20.0, 20.0, 20.0], when=times)) == 1


def test_leap_day_calendars(spark):
    times = [dt.datetime(2008, 2, 27), dt.datetime(2008, 2, 28), dt.datetime(2008, 3, 1)]
    rows = series(spark, [20.0, 20.0, 20.0], when=times)
    assert count_events(spark, rows) == 0
    assert count_events(spark, rows, calendar="noleap") == 1


def test_new_year_and_constant_series(spark):
    times = [dt.datetime(2006, 12, 30), dt.datetime(2006, 12, 31), dt.datetime(2007, 1, 1)]
    assert count_events(spark, series(spark, [20.0, 20.0, 20.0], when=times)) == 1
    d = daily_values(raw(spark, series(spark, [5.0] * 5)), "trefhtmx")
    ev = find_extremes(d, Percentiles((0.98,)))
    assert ev.count() == 5 and ev.select("single_event_dur").first()[0] == 5


def test_latest_load_wins_and_ties(spark):
    t = day(1)
    rows = [(1, 0.0, 0.0, t, 1.0, LOAD), (1, 0.0, 0.0, t, 1.0, LOAD),            # exact repeat
            (1, 0.0, 0.0, t, 7.0, LOAD + dt.timedelta(days=90)),                  # late correction
            (1, 0.0, 0.0, day(2), None, LOAD), (1, 0.0, 0.0, day(2), 3.0, LOAD),  # tie: NULL lowest
            (1, 0.0, 0.0, day(3), 4.0, LOAD), (1, 0.0, 0.0, day(3), 6.0, LOAD),   # tie: larger value
            (1, 0.0, 0.0, day(4), 2.0, LOAD), (1, 0.0, 0.0, day(4), None, LOAD + dt.timedelta(days=1))]
    d = {r.date.day: r.value for r in daily_values(raw(spark, rows), "trefhtmx", keep_nulls=True).collect()}
    assert d == {1: 7.0, 2: 3.0, 3: 6.0, 4: None}


def test_wet_days_rule(spark):
    vals = [0.0, 0.0, 0.0, 2.0, 4.0, 6.0]
    rows = [(1, 0.0, 0.0, day(i + 1), v, LOAD) for i, v in enumerate(vals)]
    df = raw(spark, rows).withColumnRenamed("trefhtmx", "prect")
    wet = daily_values(df, "prect", positive_only=True).groupBy().agg(F.percentile("value", 0.5)).first()[0]
    every = daily_values(df, "prect").groupBy().agg(F.percentile("value", 0.5)).first()[0]
    assert (wet, every) == (4.0, 1.0)
