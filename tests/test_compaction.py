"""Rewriting a result table: nothing is lost, wherever the job stops."""

import datetime as dt

import pytest

from canicula.sources import compaction
from canicula.sources.sinks import Workspace, table_columns


@pytest.fixture
def table(spark):
    """Event days made up for the test, in three partitions, each stored twice."""
    rows = [(float(lat), float(lon), dt.datetime(2006, 7, d), 300.0 + d, 299.0, 2, 301.0, lat * 10 + lon, 3, 6, p, "trefhtmx", m)
            for lat in range(4, 0, -1) for lon in range(3) for d in (3, 1, 2) for p, m in ((98, 1), (98, 2), (90, 1))]
    schema = ", ".join(f"{c} {t}" for c, t, _ in table_columns("member"))
    stored = Workspace.fresh(spark).table("events", layout="member").create_if_absent()
    for _ in range(2):
        stored.append(spark.createDataFrame(rows, schema).repartition(3))
    return stored, rows


def days(table):
    table.refresh()
    return sorted(tuple(r) for r in table.read().collect())


def test_each_day_stands_once_in_sorted_files(spark, table):
    stored, rows = table
    assert sorted(tuple(r) for r in compaction.compact(stored).collect()) == sorted(rows)
    for file in stored.read().inputFiles():
        inside = [tuple(r) for r in spark.read.parquet(file).select("lat", "lon", "time_list").collect()]
        assert inside == sorted(inside)
    assert sorted(tuple(r) for r in compaction.compact(stored).collect()) == sorted(rows)
    stored.append(spark.createDataFrame(rows[:5], stored.read().schema))
    assert len(days(stored)) == len(rows) + 5
    stored.truncate({"percentile": 98})
    assert {r[10] for r in days(stored)} == {90}


def test_a_stop_before_or_during_the_switch_loses_nothing(spark, table, monkeypatch):
    stored, rows = table
    new = compaction.rewrite(stored)
    assert days(stored) == sorted(rows * 2)

    run, switched = type(spark).sql, []

    def stop_after_one(session, text, *args, **kwargs):
        if text.startswith("ALTER TABLE"):
            if switched:
                raise KeyboardInterrupt
            switched.append(text)
        return run(session, text, *args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(type(spark), "sql", stop_after_one)
        compaction.switch_to(new)
    assert set(days(stored)) == set(rows) and len(rows) < len(days(stored)) < 2 * len(rows)
    compaction.compact(stored)
    assert days(stored) == sorted(rows)


def test_rows_that_arrive_during_the_rewrite_stop_the_switch(spark, table):
    stored, rows = table
    new = compaction.rewrite(stored)
    stored.append(spark.createDataFrame(rows[:1], stored.read().schema))
    with pytest.raises(compaction.TableChanged):
        compaction.switch_to(new)
    assert len(days(stored)) == 2 * len(rows) + 1
