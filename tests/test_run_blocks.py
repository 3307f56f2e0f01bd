"""Runs found year by year, against detection over whole series."""

import datetime as dt
import random

from pyspark.sql import functions as F

from canicula.operators.run_blocks import events_over_years, yearly_runs
from canicula.streaming import events as stream_events
from canicula.sources.tables import TMAX_SCHEMA

K = ["member_id", "lat", "lon"]


def plain_events(values, least=3):
    """Events of {date: value}, day by day."""
    out, run = [], []
    for day in [*sorted(values), dt.date(9999, 1, 1)]:
        hot = values.get(day, 0) >= 305
        if run and (not hot or day - run[-1] != dt.timedelta(1)):
            if len(run) >= least:
                out.append((run[0], run[-1], len(run), round(sum(values[d] for d in run) / len(run), 6)))
            run = []
        if hot:
            run.append(day)
    return out


def series(seed):
    """Values made up for the test: long hot spells over several years, gaps, and cool days."""
    r, day, out = random.Random(seed), dt.date(2006, 11, 20), {}
    while day < dt.date(2010, 2, 10):
        hot = r.random() < 0.6
        for _ in range(r.choice([1, 2, 3, 40, 400]) if hot else r.choice([1, 2, 5])):
            if r.random() > 0.002:
                out[day] = 306.0 + r.randrange(5) if hot else 290.0
            day += dt.timedelta(1)
    return out


def test_events_join_over_any_number_of_years_and_any_row_order(spark):
    table = {(m, float(m % 3), 1.5): series(m) for m in range(8)}
    rows = [(*k, dt.datetime.combine(d, dt.time(12)), v) for k, days in table.items() for d, v in days.items()]
    random.Random(1).shuffle(rows)
    daily = spark.createDataFrame(rows, "member_id int, lat double, lon double, time timestamp_ntz, value double").repartition(5)
    found = events_over_years(yearly_runs(daily, K, 305.0), K).withColumn("mean_value", F.round("mean_value", 6)).collect()
    assert sorted(map(tuple, found)) == sorted((*k, *e) for k, days in table.items() for e in plain_events(days))
    assert any(r.duration > 366 for r in found)


def test_a_delivery_reads_the_years_it_touches_only(spark, tmp_path, monkeypatch):
    read, whole = [], stream_events.read_partitions

    def watched(session, path, value, pairs):
        rows = whole(session, path, value, pairs)
        read.append((pairs, rows))
        return rows

    monkeypatch.setattr(stream_events, "read_partitions", watched)
    start, loaded = dt.datetime(2006, 1, 1), dt.datetime(2020, 1, 1)
    hot = {dt.date(2006, 12, 30) + dt.timedelta(k) for k in range(4)} | {dt.date(2008, 5, k) for k in (1, 2, 4, 5)}
    first = [(1, 0.0, 0.0, start + dt.timedelta(k), 306.0 if (start + dt.timedelta(k)).date() in hot else 300.0, loaded) for k in range(1000)]
    late = [(1, 0.0, 0.0, dt.datetime(2008, 5, 3), 307.0, loaded + dt.timedelta(1))]
    args = [str(tmp_path / n) for n in ("source", "clean", "events", "quarantine", "checkpoint")]
    for rows in (first, late):
        spark.createDataFrame(rows, TMAX_SCHEMA).coalesce(1).write.mode("append").parquet(args[0])
        stream_events.start_event_stream(spark, *args)
    assert [pairs for pairs, _ in read] == [[(1, 2006), (1, 2007), (1, 2008)], [(1, 2008)]]
    plan = read[-1][1]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2008" in plan.split("PartitionFilters: [")[1].split("]")[0]
    after = [tuple(r)[:1] + tuple(r)[4:7] for r in stream_events.events_after_each_batch(spark, args[2], 1).collect()]
    new_year, may = (dt.date(2006, 12, 30), dt.date(2007, 1, 2), 4), (dt.date(2008, 5, 1), dt.date(2008, 5, 5), 5)
    assert sorted(after) == [(0, *new_year), (1, *new_year), (1, *may)]
