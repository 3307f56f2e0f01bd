"""Working with result tables: list, query, preview, export and drop; and the sample of recent jobs."""

from pyspark.sql import functions as F

from canicula.plans import jobs, tables
from canicula.sources.sinks import Workspace
from canicula.sources.tables import read_table


def test_tables_are_listed_exported_and_dropped(spark, sf001, tmp_path, capfd):
    ws = Workspace.fresh(spark)
    tables.register_inputs(spark, sf001)
    rows = tables.notebook_event_export(spark, sf001, workspace=ws, csv_path=str(tmp_path / "days"))
    listed = {r.name: r.is_own for r in tables.list_tables(spark, ws.database).collect()}
    assert listed["extreme_events"] and not listed["tmax_daily"]
    assert "time_list" in capfd.readouterr().out  # the preview
    exported = spark.read.option("header", True).csv(str(tmp_path / "days"))
    assert exported.columns == rows.columns and exported.count() == rows.count() > 0
    left = tables.drop_result_table(ws.table("extreme_events"))
    assert "extreme_events" not in {r.name for r in left.collect()} and not ws.table("extreme_events").exists()


def test_sql_runs_over_the_observation_tables(spark, sf001):
    counted = {(r.event_kind, r.member_id): r.rows for r in tables.run_sql(spark, sf001).collect()}
    expected = {("trefhtmx", r.member_id): r["count"] for r in read_table(spark, sf001, "tmax_daily").groupBy("member_id").count().collect()}
    assert {k: v for k, v in counted.items() if k[0] == "trefhtmx"} == expected
    assert tables.run_sql(spark, sf001, "SELECT max(lat) AS top FROM precip_daily").first().top <= 90


def test_recent_jobs_are_sampled_repeatably(spark, sf001):
    one, two = (jobs.job_recent_sample(spark, sf001).collect() for _ in range(2))
    finished = {r.job_id for r in jobs.jobs(spark, sf001).where(F.col("end_time").isNotNull()).collect()}
    assert one == two and len(one) > 0 and {r.job_id for r in one} <= finished
    assert [r.start_time for r in one] == sorted(r.start_time for r in one)
