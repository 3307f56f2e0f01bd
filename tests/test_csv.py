"""CSV source and sink: spreadsheet-style wide extracts and exported event
rows, checked on rows the tests build and by exact round trips."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from canicula.plans.extremes import find_extremes
from canicula.operators.events import FixedThresholds
from canicula.sources.observations import daily_values
from canicula.sources.sinks import new_run_path, write_csv
from canicula.sources.tables import read_csv


def _write_text(spark, text: str, what: str) -> str:
    folder = new_run_path(spark, what)
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write(text)
    return folder


def _key(row, cols):
    out = []
    for c in cols:
        v = row[c]
        out.append(("nan",) if isinstance(v, float) and math.isnan(v) else (v,))
    return tuple(out)


def test_event_export_reads_back_exactly(spark):
    schema = "member_id INT, lat DOUBLE, lon DOUBLE, time TIMESTAMP_NTZ, trefhtmx DOUBLE, loaded_at TIMESTAMP_NTZ"
    load = dt.datetime(2024, 1, 1)
    values = [301.25, 305.5, 306.125, 307.0, 299.0, 305.0, 305.0, 305.0, float("nan"), 310.0]
    rows = [(1, -45.123456789, 0.625, dt.datetime(2006, 7, 1) + dt.timedelta(days=i), v, load)
            for i, v in enumerate(values)]
    daily = daily_values(spark.createDataFrame(rows, schema), "trefhtmx")
    events = find_extremes(daily, FixedThresholds((305.0,))).drop("ci")
    expected = sorted(events.collect())
    assert len(expected) == 6

    folder = new_run_path(spark, "event-export")
    write_csv(events, folder)
    back = read_csv(spark, folder, events.schema)
    assert back.dtypes == events.dtypes
    assert sorted(back.collect()) == expected


def test_read_csv_rejects_missing_columns(spark):
    folder = _write_text(spark, "lat,lon\n1.0,2.0\n", "short-csv")
    schema = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("value", T.DoubleType())])
    try:
        read_csv(spark, folder, schema)
    except ValueError as e:
        assert "value" in str(e)
    else:
        raise AssertionError("a CSV without a declared column must be rejected")


def test_read_csv_bad_numbers_become_null(spark):
    folder = _write_text(spark, "lat,when\nnorth,2006-01-01 00:00:00\n2.5,not a time\n", "bad-csv")
    schema = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("when", T.TimestampNTZType())])
    got = sorted(read_csv(spark, folder, schema).select(F.col("lat"), F.col("when")).collect(),
                 key=lambda r: (r.lat is None, r.lat or 0))
    assert got[0].lat == 2.5 and got[0].when is None
    assert got[1].lat is None and got[1].when == dt.datetime(2006, 1, 1)
