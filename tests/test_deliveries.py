"""Time bounds, restarts and late deliveries, on rows made up for the tests."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from canicula.functions import in_period
from canicula.plans import quality
from canicula.sources.sinks import new_run_path
from canicula.sources.tables import TMAX_SCHEMA, read_validated


def rows(spark, *values):
    """Member 1's rows at one cell: day, value and day of loading."""
    day = dt.datetime.fromisoformat
    return spark.createDataFrame([(1, 10.0, 20.0, day(d), v, day(loaded)) for d, v, loaded in values], TMAX_SCHEMA)


@pytest.fixture
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before is not None:
        os.environ["TZ"] = before
    time.tzset()


def test_year_bounds_do_not_depend_on_the_host(spark, new_york):
    days = spark.sql("SELECT explode(sequence(DATE'2005-12-31', DATE'2016-01-01')) AS day") \
        .select(F.col("day").cast("timestamp_ntz").alias("time")).where(in_period("time", 2006, 2015))
    first, last = days.agg(F.min("time").cast("string"), F.max("time").cast("string")).first()
    assert (first, last) == ("2006-01-01 00:00:00", "2015-12-31 00:00:00")


def test_every_files_schema_is_checked(spark):
    path = new_run_path(spark, "schemas")
    good = rows(spark, ("2010-01-01", 1.0, "2020-01-01"))
    good.write.parquet(path)
    assert read_validated(spark, path, TMAX_SCHEMA).count() == 1
    good.drop("loaded_at").write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="loaded_at"):
        read_validated(spark, path, TMAX_SCHEMA)


def test_nan_is_no_fill_value(spark):
    path = new_run_path(spark, "quality")
    rows(spark, ("2010-01-01", float("nan"), "2020-01-01"), ("2010-01-02", 9.97e36, "2020-01-01"),
         ("2010-01-03", None, "2020-01-01")).write.parquet(f"{path}/tmax_daily.parquet")
    report = quality.observation_quality_report(spark, path).first()
    assert (report.null_values, report.nan_values, report.fill_values) == (1, 1, 1)
