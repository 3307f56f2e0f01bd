"""Threshold jobs: per-series percentiles, several probabilities at once,
wet-day rules, one quantile per model column, and stored baselines.

Each series' percentile is a grouped aggregate; Spark's exact ``percentile``
keeps a value-to-count map per group, so partial aggregation already merges
repeated values on the map side.  A series holds one value per day, which
bounds every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.functions import percentile_label, period_label, tidy_probability
from canicula.plans.extremes import observed
from canicula.plans.wide import wide_distinct_rows, wide_to_long
from canicula.sources.observations import ALL_TIME, SERIES_KEYS, Period, daily_values
from canicula.sources.sinks import Workspace, clustered, replacing_partitions
from canicula.sources.tables import POSITIVE_ONLY_VARIABLES, read_observations, read_table

K = list(SERIES_KEYS)


def series_percentiles(daily: DataFrame, probabilities: Sequence[float], keys: Sequence[str] = K,
                       method: str = "exact", accuracy: int = 10000) -> DataFrame:
    """One row per series and probability: ``percentile`` (as written),
    ``quant`` and ``n`` (values counted)."""
    probs = [float(p) for p in probabilities]
    agg = F.percentile("value", probs) if method == "exact" else \
        F.percentile_approx("value", probs, accuracy)
    per = daily.where(F.col("value").isNotNull()).groupBy(*keys).agg(
        agg.alias("_q"), F.count("value").alias("n"))
    written = F.array(*[F.lit(tidy_probability(p)) for p in probabilities])
    return per.select(*keys, "n", F.posexplode("_q").alias("_i", "quant")) \
        .withColumn("percentile", F.element_at(written, F.col("_i") + 1)).drop("_i")


def cell_thresholds(spark: SparkSession, data_dir: str, p: float = 0.98) -> DataFrame:
    """Each member and cell's own exact temperature percentile over
    2006-2015, with the number of values it is taken from."""
    daily = observed(spark, data_dir, "trefhtmx", period=Period(2006, 2015, 1, 12))
    return series_percentiles(daily, [p]).select(*K, "quant", F.col("n").cast("long"))


def member_threshold_spread(spark: SparkSession, data_dir: str, p: float = 0.98) -> DataFrame:
    """Per cell, how much the members disagree on what "extreme" means: the
    number of members with a threshold there, the lowest, highest, range,
    mean and population standard deviation of their own exact percentiles
    over 2006-2015, and the members holding the lowest and the highest
    threshold (the smaller member id on a tie).

    Two aggregates: one row per series, then one per cell; a cell has at most
    one row per ensemble member, which bounds the second group.
    """
    per_series = cell_thresholds(spark, data_dir, p)
    low = F.min(F.struct(F.col("quant").alias("q"), F.col("member_id").alias("m")))
    high = F.max(F.struct(F.col("quant").alias("q"), (-F.col("member_id")).alias("m")))
    return per_series.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).cast("long").alias("members"),
        F.min("quant").alias("min_quant"),
        F.max("quant").alias("max_quant"),
        (F.max("quant") - F.min("quant")).alias("quant_range"),
        F.avg("quant").alias("mean_quant"),
        F.stddev_pop("quant").alias("std_quant"),
        low["m"].cast("int").alias("coolest_member"),
        (-high["m"]).cast("int").alias("warmest_member"))


def approx_cell_thresholds(spark: SparkSession, data_dir: str, p: float = 0.98,
                           accuracy: int = 10000) -> DataFrame:
    """The cheaper approximate percentile: an observed value whose rank is
    within n / accuracy of the exact position."""
    daily = observed(spark, data_dir, "trefhtmx")
    return series_percentiles(daily, [p], method="approx", accuracy=accuracy) \
        .select(*K, F.col("n").cast("long"), F.col("quant").alias("quant_approx"))


def both_variables(spark, data_dir, period: Period = ALL_TIME) -> DataFrame:
    parts = [daily_values(read_observations(spark, data_dir, v), v, period=period,
                          positive_only=v in POSITIVE_ONLY_VARIABLES, kind=v)
             for v in ("trefhtmx", "prect")]
    return parts[0].unionByName(parts[1])


def multi_percentile_thresholds(spark: SparkSession, data_dir: str,
                                probabilities: Sequence[float] = (0.9, 0.95, 0.98, 0.99)) -> DataFrame:
    """Thresholds for several probabilities and both variables in one pass:
    one aggregate per series computes all probabilities."""
    daily = both_variables(spark, data_dir)
    out = series_percentiles(daily, probabilities, keys=["event_kind", *K])
    labels = F.create_map(*[x for p in probabilities
                            for x in (F.lit(tidy_probability(p)), F.lit(percentile_label(p)))])
    return out.select("event_kind", *K, "percentile",
                      labels[F.col("percentile")].cast("int").alias("percentile_label"), "quant")


def wet_day_thresholds(spark: SparkSession, data_dir: str, p: float = 0.9) -> DataFrame:
    """Precipitation thresholds as a percentile of wet days only and of all
    days, side by side, with the day counts."""
    daily = observed(spark, data_dir, "prect", positive_only=False)
    wet = F.when(F.col("value") > 0, F.col("value"))
    return daily.groupBy(*K).agg(
        F.percentile(wet, float(p)).alias("wet_quant"),
        F.percentile("value", float(p)).alias("all_quant"),
        F.count(wet).cast("long").alias("wet_days"),
        F.count("value").cast("long").alias("days"))


def multi_model_quantile(spark: SparkSession, data_dir: str, p: float = 0.98) -> DataFrame:
    """One exact percentile per cell for every member column of the wide
    extract, each column treated as its own model."""
    wide = wide_distinct_rows(read_table(spark, data_dir, "tmax_wide"))
    long = wide_to_long(wide, keep_model_name=True)
    return long.groupBy("lat", "lon", "model").agg(F.percentile("trefhtmx", float(p)).alias("quant"))


def baseline_rows(spark: SparkSession, data_dir: str, period: Period,
                  probabilities: Sequence[float]) -> DataFrame:
    """Per member, cell, variable and probability the exact percentile over the
    baseline period, labelled with the period, in the stored-baseline layout."""
    daily = both_variables(spark, data_dir, period=period)
    label = period_label(period.start_year, period.start_month, period.end_year, period.end_month)
    out = series_percentiles(daily, probabilities, keys=["event_kind", *K])
    return out.select(*K, "quant", "percentile", "event_kind",
                      F.lit(label).alias("percentile_period"))


def build_baseline(spark: SparkSession, data_dir: str, period: Period = Period(2006, 2010, 1, 12),
                   probabilities: Sequence[float] = (0.9, 0.95, 0.98, 0.99),
                   workspace: Workspace | None = None) -> DataFrame:
    """Compute and store the thresholds a baseline comparison reads.

    The table is partitioned by (percentile_period, event_kind) and written
    with dynamic partition overwrite, so a rerun replaces its partitions
    instead of duplicating rows.  Returns the stored rows of the period.
    """
    rows = baseline_rows(spark, data_dir, period, probabilities)
    ws = workspace or Workspace.fresh(spark)
    name = f"`{ws.database}`.`threshold_baseline`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (member_id INT, lat DOUBLE, lon DOUBLE, quant DOUBLE, "
        "percentile DOUBLE, event_kind STRING, percentile_period STRING) USING parquet "
        "PARTITIONED BY (percentile_period, event_kind)")
    stored_rows = rows.select("member_id", "lat", "lon", "quant", "percentile", "percentile_period",
                              "event_kind")
    with replacing_partitions(spark):
        clustered(stored_rows, ["percentile_period", "event_kind"]).write.insertInto(name, overwrite=True)
    label = period_label(period.start_year, period.start_month, period.end_year, period.end_month)
    stored = spark.table(name).where(F.col("percentile_period") == label)
    return stored.select("member_id", "lat", "lon", "quant", "percentile", "event_kind",
                         "percentile_period")
