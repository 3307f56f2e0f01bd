"""Compound extremes: hot and dry at the same time.

A compound day is a day on which a series' temperature is at or above its
own percentile while the same member and cell records no precipitation (a
value of zero or below; tiny negative rates are dry).  Runs of consecutive
compound days lasting at least the minimum duration are compound events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.operators.events import Percentiles, hot_days, number_runs, run_table
from canicula.plans.extremes import observed
from canicula.sources.observations import SERIES_KEYS

K = list(SERIES_KEYS)


def compound_events(tmax_daily: DataFrame, precip_daily: DataFrame, p: float = 0.9,
                    min_duration: int = 3) -> DataFrame:
    """One row per compound hot-and-dry event of a member and cell.

    Both inputs are clean daily values (``daily_values``).  The temperature
    threshold is the series' exact percentile over all its days; the join
    with dry days runs on hot days only, a few percent of the rows.
    """
    hot = hot_days(tmax_daily, K, Percentiles((float(p),)))
    dry = precip_daily.where(F.col("value") <= 0).select(*K, "date", F.col("value").alias("precip"))
    both = hot.join(dry, [*K, "date"], "inner")
    runs = number_runs(both, ["ci", *K])
    events = run_table(runs, ["ci", *K]).where(F.col("length") >= int(min_duration))
    return events.select(*K, "start_date", "end_date", F.col("length").cast("int").alias("duration"),
                         F.col("mean_value").alias("mean_tmax"), F.col("max_value").alias("max_tmax"),
                         F.col("quant").alias("tmax_quant"))


def compound_hot_dry(spark: SparkSession, data_dir: str, p: float = 0.9, min_duration: int = 3) -> DataFrame:
    """Hot-and-dry events of every member and cell over the whole record."""
    tmax = observed(spark, data_dir, "trefhtmx")
    precip = observed(spark, data_dir, "prect", positive_only=False)
    return compound_events(tmax, precip, p, min_duration)
