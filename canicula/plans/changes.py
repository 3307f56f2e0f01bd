"""How heat waves change: over the years, and when corrected data arrive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicula.functions import clean_value, zoneless
from canicula.operators.events import mark_event_days, mark_long_runs
from canicula.plans.extremes import observed
from canicula.sources.observations import SERIES, SERIES_KEYS, gathered, with_series
from canicula.sources.tables import read_observations

K = list(SERIES_KEYS)


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def trends(yearly: DataFrame, keys: list[str]) -> DataFrame:
    """Trend of each series of yearly counts (``keys``, ``year``, ``n``) with two
    years or more.

    ``slope`` is the median change per year over all pairs of years (Theil-Sen).
    ``s`` counts the pairs that rise less those that fall, and ``z`` is its
    size in standard deviations, corrected for ties (Mann-Kendall): beyond 1.96
    either way a trend is unlikely to be chance.
    """
    counts = yearly.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("year", "n"))).alias("c")).where(F.size("c") > 1)
    years = F.size("c")
    pairs = F.flatten(F.transform("c", lambda a: F.transform(
        F.filter("c", lambda b: b["year"] > a["year"]),
        lambda b: F.struct((b["n"] - a["n"]).alias("rise"), (b["year"] - a["year"]).alias("apart")))))
    rising = F.aggregate("pairs", F.lit(0).cast("long"), lambda s, p: s + F.signum(p["rise"]).cast("long"))

    # A group of t equal counts adds t(t-1)(2t+5); each of its years adds a t-th of that.
    def tied(year: Column) -> Column:
        t = F.size(F.filter("c", lambda other: other["n"] == year["n"]))
        return (t - 1) * (2 * t + 5)
    ties = F.aggregate("c", F.lit(0), lambda total, year: total + tied(year))
    variance = (years * (years - 1) * (2 * years + 5) - ties) / 18
    return counts.withColumn("pairs", pairs).withColumn("s", rising).select(
        *keys, years.alias("years"), _median(F.transform("pairs", lambda p: p["rise"] / p["apart"])).alias("slope"), "s",
        F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt(variance)).alias("z"))


def heat_wave_trends(spark: SparkSession, data_dir: str, p: float = 0.98) -> DataFrame:
    """Per member and cell, whether heat-wave days become more frequent over the
    years, by how much per year, and how surely.  Years without a value don't count."""
    days = mark_event_days(observed(spark, data_dir, "trefhtmx"), K, p)
    return trends(days.groupBy(*K, F.year("date").alias("year")).agg(F.count_if("in_event").alias("n")), K)


def event_day_changes(raw: DataFrame, value_col: str, published: _dt.datetime, p: float = 0.9, min_duration: int = 3) -> DataFrame:
    """Event days that differ between the rows loaded before ``published`` and all rows.

    A late value can move its series' percentile and so add or remove event
    days far from its own date.  Both versions are worked out side by side, in
    one pass over the rows and with the same partitioning by series.  Runs are
    looked for among the days that are hot in either version only.
    """
    loaded = F.struct("loaded_at", clean_value(F.col(value_col)).alias("value"))
    days = with_series(raw).repartition(SERIES).groupBy(SERIES, *K, F.to_date("time").alias("date")).agg(
        F.max(F.when(F.col("loaded_at") < zoneless(published), loaded))["value"].alias("old_value"), F.max(loaded)["value"].alias("new_value"))
    series = Window.partitionBy(*gathered(days, K))
    days = days.withColumns({f"{v}_quant": F.percentile(f"{v}_value", float(p)).over(series) for v in ("old", "new")})
    hot = {v: F.col(f"{v}_value") >= F.col(f"{v}_quant") for v in ("old", "new")}
    days = days.where(hot["old"] | hot["new"])
    for version in ("old", "new"):
        days = mark_long_runs(days, K, hot[version], f"in_{version}", min_duration)
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    differs = (F.col("in_old") != F.col("in_new")) | (F.col("in_old") & (F.col("old_value") != F.col("new_value")))
    return days.where(differs).select(
        *K, "date", change.alias("change"), *[F.when(F.col(f"in_{v}"), F.col(f"{v}_value")).alias(f"{v}_value") for v in ("old", "new")],
        "old_quant", "new_quant")


def corrected_event_changes(spark: SparkSession, data_dir: str, published: _dt.datetime = _dt.datetime(2024, 6, 1)) -> DataFrame:
    """Published heat-wave days that late corrections add, remove or give a new
    value, so that users of the results can follow."""
    return event_day_changes(read_observations(spark, data_dir, "trefhtmx"), "trefhtmx", published)
