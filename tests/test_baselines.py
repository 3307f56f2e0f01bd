"""Percentiles of pools, moving baselines and archive repair on hand-made cases."""

import math
import random

import pytest
from pyspark.sql import functions as F

from canicula.operators.ranks import pool_percentiles, values_at_ranks
from canicula.plans import baselines
from canicula.plans.thresholds import both_variables
from canicula.sources.sinks import Workspace


@pytest.mark.parametrize("bins", [3, 4096])
def test_ranks_of_pools_equal_a_full_sort(spark, bins):
    r = random.Random(4)
    pools = {"wide": [r.choice([-1, 1]) * 10.0 ** r.randint(-300, 300) for _ in range(2000)], "one": [2.5], "same": [0.1] * 500,
             "close": [1.0 + k * 2.0 ** -52 for k in range(300)] * 2, "tied": [0.0] * 900 + [1e-9, 1.0, 1e9]}
    table = spark.createDataFrame([(g, v) for g, vs in pools.items() for v in vs], "g string, value double").repartition(4).cache()
    ranks = {g: sorted({0, len(v) // 3, len(v) // 2, len(v) - 1}) for g, v in pools.items()}
    assert values_at_ranks(table, "g", ranks, bins) == {(g, k): sorted(pools[g])[k] for g, ks in ranks.items() for k in ks}


def test_pool_percentiles_interpolate(spark):
    table = spark.createDataFrame([("a", float(v)) for v in (100, 200, 300)], "g string, value double")
    assert [(g, p, n, round(q, 9)) for g, p, n, q in pool_percentiles(table, "g", [0.3, 1.0])] == [("a", 0.3, 3, 160.0), ("a", 1.0, 3, 300.0)]


def test_moving_baselines_stay_within_their_error(spark, sf001):
    found = baselines.moving_baseline_thresholds(spark, sf001).collect()
    values = {}
    for r in both_variables(spark, sf001).groupBy("event_kind", "member_id", "lat", "lon", F.year("date").alias("y")).agg(F.collect_list("value").alias("v")).collect():
        values.setdefault(tuple(r)[:4], {})[r.y] = r.v
    expected = {(*k, f"{a}-1-{a + 4}-12", p) for k, years in values.items() for a in range(2006, 2012)
                if any(a <= y <= a + 4 for y in years) for p in (0.9, 0.95, 0.98, 0.99)}
    assert {tuple(r)[:6] for r in found} == expected and len(found) == len(expected)
    for r in found:
        first = int(r.percentile_period[:4])
        own = sorted(v for y, vs in values[tuple(r)[:4]].items() if first <= y <= first + 4 for v in vs)
        low, high = own.index(r.quant) + 1, len(own) - own[::-1].index(r.quant)
        assert r.n == len(own) and low - 1 - 0.01 * r.n <= r.percentile * r.n <= high + 1 + 0.01 * r.n


def test_archive_rows_find_their_cell_and_no_other(spark):
    rows = [(None, 10.0004, 359.9996, 1.0), (None, 10.0, 360.0, 1.0), (1, 10.002, 20.0, 1.0), (1, -0.0009, 0.0, 2.0), (1, 0.0, 0.0004, 3.0), (2, 0.0, 0.0, None),
            (2, 0.0, 0.0, math.nan), (2, 0.0, 0.0, 5.0), (2, 0.0, 0.0, 5.0)]
    archive = spark.createDataFrame([(*r, 0.9500000000000001, "trefhtmx", "p") for r in rows],
                                    "member_id int, lat double, lon double, quant double, percentile double, event_kind string, percentile_period string")
    cells = spark.createDataFrame([(10.0, 360.0), (10.001, 359.999), (0.0, 0.0), (5.0, 5.0)], "lat double, lon double")
    repaired, aside = baselines.repair_archive(archive, cells)
    assert {tuple(r) for r in repaired.collect()} == {(None, 10.0, 360.0, 1.0, 0.95, "trefhtmx", "p"), (2, 0.0, 0.0, 5.0, 0.95, "trefhtmx", "p")}
    assert sorted(r.reason for r in aside.collect()) == ["different thresholds"] * 2 + ["no observed cell"] + ["no threshold"] * 2
    again, _ = baselines.repair_archive(repaired, cells)
    assert again.exceptAll(repaired).isEmpty() and again.count() == 2


def test_summaries_alone_give_new_periods(spark, sf001):
    summaries = baselines.store_yearly_summaries(both_variables(spark, sf001), Workspace.fresh(spark))
    found = baselines.thresholds_from_summaries(summaries, [(2007, 2007), (2006, 2015)], [0.5])
    assert {r[0] for r in found.select("percentile_period").distinct().collect()} == {"2007-1-2007-12", "2006-1-2015-12"}
    assert all("_summaries" in f for f in found.inputFiles())
