"""Data-quality jobs over the raw observation loads and the threshold archive.

They report what the detection jobs silently resolve: repeated rows, late
corrections, missing-value codes, gaps in the daily record, and archived
threshold keys a baseline comparison cannot use.  All are hierarchical
grouped aggregates, each level combined on the map side before it shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicula.functions import FILL_VALUE_FLOOR, clean_value
from canicula.sources.observations import SERIES, SERIES_KEYS, daily_values, with_series
from canicula.sources.tables import read_observations, read_table

K = list(SERIES_KEYS)
RAW_COLUMNS = ["member_id", "lat", "lon", "time", "trefhtmx", "loaded_at"]


def duplicate_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member, cell and day with more than one row, which would split
    runs if left in: row counts, distinct rows and values, load times.

    Rows move once, to gather each series.  There a day that is alone has other
    dates beside it, and only the others are grouped and counted.
    """
    raw = with_series(read_observations(spark, data_dir, "trefhtmx").withColumn("date", F.to_date("time"))).repartition(SERIES)
    key, w, day = [SERIES, *K, "date"], Window.partitionBy(SERIES, *K).orderBy("date"), F.struct("date")
    shared = raw.withColumn("_shared", day.eqNullSafe(F.lag(day).over(w)) | day.eqNullSafe(F.lead(day).over(w))).where("_shared")
    whole = shared.groupBy(*key, *[c for c in RAW_COLUMNS if c not in K]).agg(F.count(F.lit(1)).alias("c"))
    per_value = whole.groupBy(*key, "trefhtmx").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    return per_value.groupBy(*key).agg(
        F.sum("c").cast("long").alias("rows"),
        F.sum("n").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.min("first").alias("first_loaded"),
        F.max("last").alias("last_loaded")).drop(SERIES)


EXPECTED_FIRST = _dt.date(2006, 1, 1)
EXPECTED_YEARS = 10


def missing_days_report(spark: SparkSession, data_dir: str, first_year: int = 2006,
                        years: int = EXPECTED_YEARS) -> DataFrame:
    """Per series: model days present, missing and NULL, the longest gap of
    consecutive expected days without a row, and rows on unexpected dates.

    Expected days are every date of the years except 29 February (365 per
    year); a gap is measured in model-calendar order, so 28 February and
    1 March are neighbours.
    """
    raw = read_observations(spark, data_dir, "trefhtmx")
    kept = daily_values(raw, "trefhtmx", keep_nulls=True)
    total = 365 * int(years)
    d = F.col("date")
    leap_day = (F.month(d) == 2) & (F.dayofmonth(d) == 29)
    in_span = F.year(d).between(int(first_year), int(first_year) + int(years) - 1)
    doy = F.dayofyear(d) - F.when(
        (F.month(d) > 2) & ((F.year(d) % 4 == 0) & ((F.year(d) % 100 != 0) | (F.year(d) % 400 == 0))), 1
    ).otherwise(0)
    idx = F.when(in_span & ~leap_day, (F.year(d) - int(first_year)) * 365 + doy - 1)
    # Unexpected days have no idx and sort first, so the first expected day still counts from the start.
    w = Window.partitionBy(*K).orderBy("idx")
    gaps = kept.withColumn("idx", idx) \
        .withColumn("gap", F.col("idx") - F.coalesce(F.lag("idx").over(w), F.lit(-1)) - 1)
    out = gaps.groupBy(*K).agg(
        F.max("gap").alias("inner_gap"), F.max("idx").alias("last_idx"),
        F.count("idx").alias("present_days"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("null_days"),
        F.sum(F.when(F.col("idx").isNull(), 1).otherwise(0)).cast("long").alias("extra_days"))
    present = F.col("present_days")
    longest = F.when(present == 0, F.lit(total)).otherwise(
        F.greatest(F.col("inner_gap"), F.lit(total - 1) - F.col("last_idx")))
    return out.select(*K, present, (F.lit(total) - present).cast("long").alias("missing_days"),
                      "null_days", longest.cast("int").alias("longest_gap"), "extra_days")


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: rows, exact repeats, keys, corrected keys, NULL, NaN and fill
    values, cells, time span and the latest load."""
    raw = read_observations(spark, data_dir, "trefhtmx")
    v = F.col("trefhtmx")
    whole = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_key = whole.groupBy(*K, "time").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(v.isNull(), F.col("c")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.isnan(v), F.col("c")).otherwise(0)).alias("nans"),
        F.sum(F.when((v >= F.lit(FILL_VALUE_FLOOR)) & ~F.isnan(v), F.col("c")).otherwise(0)).alias("fills"),
        F.max("loaded_at").alias("last_loaded"))
    per_cell = per_key.groupBy(*K).agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.sum(F.when(F.col("distinct_rows") >= 2, 1).otherwise(0)).alias("corrected_keys"),
        F.sum("nulls").alias("nulls"), F.sum("nans").alias("nans"), F.sum("fills").alias("fills"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.max("last_loaded").alias("last_loaded"))
    return per_cell.groupBy("member_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("repeated_rows"),
        F.sum("keys").cast("long").alias("keys"),
        F.sum("corrected_keys").cast("long").alias("corrected_keys"),
        F.sum("nulls").cast("long").alias("null_values"),
        F.sum("nans").cast("long").alias("nan_values"),
        F.sum("fills").cast("long").alias("fill_values"),
        F.count(F.lit(1)).cast("long").alias("cells"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.max("last_loaded").alias("last_loaded"))


def baseline_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived threshold keys a baseline comparison cannot use: repeated
    keys, NULL thresholds, and coordinates matching no observed cell."""
    archive = read_table(spark, data_dir, "threshold_archive") \
        .withColumn("percentile", F.round("percentile", 2))
    keys = ["member_id", "lat", "lon", "percentile", "event_kind", "percentile_period"]
    per_key = archive.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max(F.when(F.col("quant").isNull(), 1).otherwise(0)).alias("has_null"))
    cells = read_observations(spark, data_dir, "trefhtmx").select("lat", "lon").distinct() \
        .withColumn("observed", F.lit(True))
    checked = per_key.join(cells, ["lat", "lon"], "left")
    problems = F.array_compact(F.array(
        F.when(F.col("rows") >= 2, F.lit("repeated")),
        F.when(F.col("has_null") == 1, F.lit("null_quant")),
        F.when(F.col("observed").isNull(), F.lit("no_cell"))))
    return checked.select(*keys, F.explode(problems).alias("problem"), "rows")


def clean_observations(raw: DataFrame, value_col: str, any_date: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into clean rows (values cleaned) and quarantined rows
    with a ``reason``.  Days outside 2006-2015 are quarantined unless ``any_date``."""
    lat, lon, t = F.col("lat"), F.col("lon"), F.col("time")
    reason = (F.when(F.col("member_id").isNull(), F.lit("member_id is NULL"))
              .when(lat.isNull() | lon.isNull(), F.lit("coordinate is NULL"))
              .when(t.isNull(), F.lit("time is NULL"))
              .when((lat < -90) | (lat > 90), F.lit("lat outside [-90, 90]"))
              .when((lon < 0) | (lon >= 360), F.lit("lon outside [0, 360)"))
              .when(F.lit(not any_date) & ((F.to_date(t) < F.lit("2006-01-01").cast("date"))
                    | (F.to_date(t) > F.lit("2015-12-31").cast("date"))), F.lit("date outside 2006-2015")))
    tagged = raw.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason") \
        .withColumn(value_col, clean_value(value_col))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
