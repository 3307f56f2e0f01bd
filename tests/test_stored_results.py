"""How results and clean tables are stored, and observation tables with other column names."""

import pytest

from canicula.plans import extremes
from canicula.sources.sinks import Workspace
from canicula.sources.tables import read_table
from tests.compare import spark_rows


def test_result_files_are_sorted_by_cell_and_time(spark, sf001):
    ws = Workspace.fresh(spark)
    extremes.extremes_all_members(spark, sf001, workspace=ws)
    files = ws.table("extreme_events_all_members", layout="ensemble").read().inputFiles()
    assert files
    for file in files:
        rows = [tuple(r) for r in spark.read.parquet(file).select("member_id", "lat", "lon", "time_list").collect()]
        assert rows == sorted(rows)


def test_own_column_names_change_no_value(spark, sf001):
    raw = read_table(spark, sf001, "tmax_daily").where("member_id = 1")
    own = raw.withColumnsRenamed({"lat": "y", "lon": "x", "time": "valid.time", "trefhtmx": "value"})
    usual = extremes.extremes_of_table(raw, "trefhtmx").drop("event_kind")
    found = extremes.extremes_of_table(own, "value", lat="y", lon="x", time="valid.time")
    assert {r.event_kind for r in found.select("event_kind").distinct().collect()} == {"value"}
    assert spark_rows(found.drop("event_kind")) == spark_rows(usual)


def test_a_column_name_that_the_table_lacks_fails(spark, sf001):
    with pytest.raises(ValueError, match="latitude"):
        extremes.extremes_of_table(read_table(spark, sf001, "tmax_daily"), "trefhtmx", lat="latitude")
