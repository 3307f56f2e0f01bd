"""Large tables: rows move once, and only as much is stored as is needed.  All rows are made up for the tests."""

import datetime as dt
import glob
import os
import re

from pyspark.sql import functions as F

from canicula.functions import percentile_of
from canicula.operators.events import FixedThresholds, Percentiles, hot_days, number_runs
from canicula.plans import baselines, changes, climatology, quality
from canicula.sources.observations import SERIES_KEYS, daily_values
from canicula.sources.sinks import Workspace, new_run_path
from canicula.sources.tables import TMAX_SCHEMA


def days(spark, value="trefhtmx", n=40):
    """Two members at two cells, ``n`` days each, in no order."""
    schema = TMAX_SCHEMA.simpleString().removeprefix("struct<").removesuffix(">").replace("trefhtmx", value)
    first, loaded = dt.datetime(2010, 12, 20), dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(m, lat, 20.0, first + dt.timedelta(days=i * 7 % n), float(i % 9), loaded)
                                  for i in range(n) for m in (1, 2) for lat in (10.0, -10.0)], schema)


def moves(df):
    """How often a plan moves its rows."""
    return len(re.findall(r"Exchange (?:hash|range)partitioning", df._jdf.queryExecution().executedPlan().toString()))


def test_a_series_is_gathered_once(spark):
    daily = daily_values(days(spark).unionByName(days(spark)), "trefhtmx")
    runs = number_runs(hot_days(daily, SERIES_KEYS, Percentiles((0.5,))), ["ci", *SERIES_KEYS])
    assert moves(runs) == 1
    assert daily.count() == 160


def test_repeated_days_are_found_in_one_move(spark):
    run = new_run_path(spark, "repeats")
    days(spark).unionByName(days(spark, n=1)).write.parquet(f"{run}/tmax_daily.parquet")
    found = quality.duplicate_day_check(spark, run)
    assert moves(found) == 1
    assert [(r.rows, r.distinct_rows, r.distinct_values) for r in found.collect()] == [(2, 1, 1)] * 4


def test_changed_event_days_are_found_in_one_move(spark):
    changed = changes.event_day_changes(days(spark), "trefhtmx", dt.datetime(2019, 1, 1), 0.5, 1)
    assert moves(changed) == 1
    assert {r.change for r in changed.collect()} == {"added"}


def test_precipitation_indices_sort_a_series_once(spark):
    run = new_run_path(spark, "rain")
    days(spark, "prect").write.parquet(f"{run}/precip_daily.parquet")
    indices = climatology.yearly_precip_indices(spark, run)
    assert moves(indices) == 1
    assert indices._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    # Rain on all days but each ninth value, so spells end on those days and at New Year.
    assert {(r.year, r.days) for r in indices.collect()} == {(2010, 12), (2011, 28)}


def test_percentile_of_an_array(spark):
    values = spark.range(2, 30).select((F.col("id") * 7 % 11).cast("double").alias("v"))
    for p in (0.0, 0.3, 0.9, 1.0):
        row = values.agg(F.percentile("v", p).alias("a"), percentile_of(F.collect_list("v"), p).alias("b")).first()
        assert row.a == row.b


def test_warm_spells_take_one_move(spark):
    run = new_run_path(spark, "warm")
    days(spark).write.parquet(f"{run}/tmax_daily.parquet")
    assert moves(climatology.calendar_day_warm_spells(spark, run)) == 1


def test_dates_do_not_move_beside_times(spark):
    plan = daily_values(days(spark), "trefhtmx")._jdf.queryExecution().optimizedPlan().toString()
    assert "date#" in plan and "date#" not in plan.split("RepartitionByExpression")[1]


def test_days_below_every_threshold_make_no_pairs(spark):
    hot = hot_days(daily_values(days(spark), "trefhtmx"), SERIES_KEYS, FixedThresholds((8.0, 3.0, 7.0)))
    assert "array_min" in hot_days(daily_values(days(spark), "trefhtmx"), SERIES_KEYS, Percentiles((0.5, 0.9))) \
        ._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.value, r.ci, r.quant) for r in hot.collect()} == {
        (float(v), ci, q) for v in range(9) for ci, q in enumerate((8.0, 3.0, 7.0)) if v >= q}


def test_yearly_summaries_merge_where_they_lie(spark):
    summaries = baselines.store_yearly_summaries(daily_values(days(spark), "trefhtmx", kind="trefhtmx"), Workspace.fresh(spark))
    found = baselines.thresholds_from_summaries(summaries, [(2010, 2011)], [0.5])
    assert moves(found) == 0
    assert [(r.n, r.quant) for r in found.collect()] == [(40, 3.0)] * 4  # 20 of 40 values are 3 at most
