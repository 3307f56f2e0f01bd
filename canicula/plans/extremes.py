"""Event-day jobs: one DataFrame plan per question, all sharing ``detect``.

Every job returns one row per event day in the event-day result layout:
the value and threshold of the day, the series' event count, event days and
mean event value, the event's own length, and a job-wide run id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.functions import percentile_label
from canicula.operators.events import (
    Detection,
    FixedThresholds,
    Percentiles,
    ThresholdTable,
    detect,
)
from canicula.sources.observations import ALL_TIME, SERIES_KEYS, Period, daily_values, with_usual_names
from canicula.sources.sinks import Workspace
from canicula.sources.tables import POSITIVE_ONLY_VARIABLES, read_observations, read_table

EVENT_DAY_COLUMNS = ["member_id", "lat", "lon", "time_list", "climate_index", "quant",
                     "frequence", "mean_climate_index", "group_id", "single_event_dur",
                     "total_duration"]


def label_column(labels: Sequence[object], ci: str = "ci", kind: str = "int"):
    """The label of each threshold index, e.g. ``[90, 95, 98]`` for a sweep."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), F.col(ci) + 1).cast(kind)


def event_days(det: Detection, group_order: Sequence[str] = SERIES_KEYS,
               group_restart: Sequence[str] = ()) -> DataFrame:
    """Event days of a detection in the result layout (plus ``ci`` and any
    combination columns); run ids restart for each threshold and for each
    ``group_restart`` group."""
    combo = [c for c in det.series if c not in SERIES_KEYS and c not in ("lat", "lon")]
    restart = [*combo, *group_restart]
    ev = det.events_with_ids(order=[c for c in group_order if c not in restart], restart=restart)
    extra = [c for c in combo]
    return ev.select(
        *extra,
        *[c for c in SERIES_KEYS if c in det.series],
        F.col("time").alias("time_list"),
        F.col("value").alias("climate_index"),
        "quant",
        F.col("frequence").cast("int").alias("frequence"),
        "mean_climate_index",
        F.col("group_id").cast("long").alias("group_id"),
        F.col("run_length").cast("int").alias("single_event_dur"),
        F.col("total_duration").cast("int").alias("total_duration"),
    )


def find_extremes(daily: DataFrame, threshold, *, min_duration: int = 3,
                  calendar: str = "gregorian", keys: Sequence[str] = SERIES_KEYS,
                  combo: Sequence[str] = (), group_order: Sequence[str] = SERIES_KEYS,
                  group_restart: Sequence[str] = ()) -> DataFrame:
    """Event days of clean daily series (see ``daily_values``).

    ``threshold`` is ``Percentiles``, ``FixedThresholds`` or
    ``ThresholdTable``.  The result has ``ci``, the index of the threshold
    that produced the row.
    """
    det = detect(daily, keys, threshold, min_duration=min_duration, calendar=calendar, combo=combo)
    return event_days(det, group_order=group_order, group_restart=group_restart)


def observed(spark: SparkSession, data_dir: str, variable: str, *, members=None,
             period: Period = ALL_TIME, positive_only: bool | None = None) -> DataFrame:
    """Clean daily values of one variable; wet-day variables keep values above
    zero only unless told otherwise."""
    if positive_only is None:
        positive_only = variable in POSITIVE_ONLY_VARIABLES
    raw = read_observations(spark, data_dir, variable)
    return daily_values(raw, variable, members=members, period=period, positive_only=positive_only)


def percentile_run(spark: SparkSession, data_dir: str, variable: str, p: float, *,
                   members=None, period: Period = ALL_TIME, min_duration: int = 3,
                   calendar: str = "gregorian") -> DataFrame:
    """Every selected member and cell against its own percentile, run ids over
    all members ordered by member, lat, lon and start; with the ``percentile``
    label and ``event_kind``."""
    daily = observed(spark, data_dir, variable, members=members, period=period)
    return labelled_extremes(daily, variable, p, min_duration=min_duration, calendar=calendar)


def labelled_extremes(daily: DataFrame, variable: str, p: float, *, min_duration: int = 3,
                      calendar: str = "gregorian") -> DataFrame:
    """Event days of clean daily series against their own percentile, with the
    ``percentile`` label and ``event_kind``."""
    ev = find_extremes(daily, Percentiles((p,)), min_duration=min_duration, calendar=calendar)
    return ev.select(*EVENT_DAY_COLUMNS,
                     F.lit(percentile_label(p)).cast("int").alias("percentile"),
                     F.lit(variable).alias("event_kind"))


def extremes_of_table(raw: DataFrame, value_col: str, p: float = 0.98, *, lat: str = "lat", lon: str = "lon",
                      time: str = "time", period: Period = Period(2006, 2015, 1, 12)) -> DataFrame:
    """Heat-wave days of every member of an observation table whose latitude,
    longitude, time and value columns the caller names.  ``event_kind`` is the
    name of the value column; a name that the table lacks raises."""
    named = with_usual_names(raw, value_col, lat=lat, lon=lon, time=time)
    return labelled_extremes(daily_values(named, value_col, period=period), value_col, p)


# --------------------------------------------------------------------------
# Registered jobs.  Each takes the session and the folder holding the tables.
# --------------------------------------------------------------------------

def extremes_single_member(spark: SparkSession, data_dir: str, member_id: int = 105,
                           p: float = 0.99, workspace: Workspace | None = None) -> DataFrame:
    """Heat-wave days of one member, each cell against its own percentile,
    appended to partition (percentile, event_kind, member_id) of the result
    table, which is created if absent.  Returns the stored partition."""
    df = percentile_run(spark, data_dir, "trefhtmx", p, members=[member_id])
    df = df.withColumn("member_id", F.lit(int(member_id)).cast("int"))
    ws = workspace or Workspace.fresh(spark)
    table = ws.table("extreme_events", layout="member").create_if_absent()
    table.append(df)
    label = percentile_label(p)
    out = table.read().where((F.col("percentile") == label) & (F.col("event_kind") == "trefhtmx")
                             & (F.col("member_id") == int(member_id)))
    return out.select("lat", "lon", "time_list", "climate_index", "quant", "frequence",
                      "mean_climate_index", "group_id", "single_event_dur", "total_duration",
                      "percentile", "event_kind", "member_id")


def extremes_fixed_threshold(spark: SparkSession, data_dir: str, threshold: float = 305.0) -> DataFrame:
    """Every member and cell against one absolute temperature threshold."""
    daily = observed(spark, data_dir, "trefhtmx")
    ev = find_extremes(daily, FixedThresholds((float(threshold),)))
    return ev.select(*EVENT_DAY_COLUMNS, F.lit("trefhtmx").alias("event_kind"))


def extremes_all_members(spark: SparkSession, data_dir: str, p: float = 0.98,
                         workspace: Workspace | None = None) -> DataFrame:
    """Every member in one job, each member and cell against its own
    percentile over 2006-2015, appended under (percentile, event_kind) with
    member_id as a data column.  Returns the stored rows."""
    period = Period(2006, 2015, 1, 12)
    df = percentile_run(spark, data_dir, "trefhtmx", p, period=period)
    ws = workspace or Workspace.fresh(spark)
    table = ws.table("extreme_events_all_members", layout="ensemble").create_if_absent()
    table.append(df)
    out = table.read().where((F.col("percentile") == percentile_label(p))
                             & (F.col("event_kind") == "trefhtmx"))
    return out.select(*EVENT_DAY_COLUMNS, "percentile", "event_kind")


def seasonal_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summer (June-August) heat waves of at least 5 days against summer-only
    95th percentiles, all members, 2006-2015."""
    return percentile_run(spark, data_dir, "trefhtmx", 0.95, period=Period(2006, 2015, 6, 8),
                          min_duration=5)


def wrapping_season_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter (December-February) heavy precipitation against wet-day 90th
    percentiles; runs cross New Year."""
    return percentile_run(spark, data_dir, "prect", 0.9, period=Period(2006, 2015, 12, 2))


def noleap_calendar_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-wave days with days counted on the 365-day model calendar, so 28
    February and 1 March are adjacent in every year."""
    return percentile_run(spark, data_dir, "trefhtmx", 0.98, calendar="noleap")


def member_subset_extremes(spark: SparkSession, data_dir: str,
                           members: object = ((1, 35, 1), (101, 105, 1))) -> DataFrame:
    """Heat-wave days for members given as end-excluded ranges
    (``[[1, 35, 1], [101, 105, 1]]`` is 1-34 and 101-104)."""
    from canicula.plans.config import expand_members
    ids = expand_members(members)
    return percentile_run(spark, data_dir, "trefhtmx", 0.98, members=ids)


def precip_extremes_all_members(spark: SparkSession, data_dir: str, p: float = 0.9,
                                workspace: Workspace | None = None) -> DataFrame:
    """Heavy-precipitation days of every member against wet-day percentiles,
    appended under (percentile, event_kind)."""
    df = percentile_run(spark, data_dir, "prect", p)
    ws = workspace or Workspace.fresh(spark)
    table = ws.table("extreme_events_all_members", layout="ensemble").create_if_absent()
    table.append(df)
    out = table.read().where((F.col("percentile") == percentile_label(p))
                             & (F.col("event_kind") == "prect"))
    return out.select(*EVENT_DAY_COLUMNS, "percentile", "event_kind")


def threshold_sweep(spark: SparkSession, data_dir: str, member_id: int = 1,
                    thresholds: object = (300, 310, 5)) -> DataFrame:
    """One member against each absolute threshold of a range (end excluded);
    each threshold is an independent run with its own run ids."""
    from canicula.plans.config import expand_values
    values = [float(v) for v in expand_values(thresholds)]
    daily = observed(spark, data_dir, "trefhtmx", members=[member_id])
    ev = find_extremes(daily, FixedThresholds(tuple(values)))
    return ev.select("lat", "lon", "time_list", "climate_index", "quant", "frequence",
                     "mean_climate_index", "group_id", "single_event_dur", "total_duration",
                     F.lit("trefhtmx").alias("event_kind"),
                     F.lit(int(member_id)).cast("int").alias("member_id"))


def sweep_event_days(spark: SparkSession, data_dir: str, variables: Sequence[str],
                     probabilities: Sequence[float], *, members=None,
                     period: Period = Period(2006, 2015, 1, 12), min_duration: int = 3,
                     per_member: bool = True) -> DataFrame:
    """Every member x probability x variable in one plan.

    Both variables are read, cleaned and unioned; one window computes all
    probabilities of a series at once; the hot (day, probability) pairs then
    run independently.  With ``per_member`` each member is its own
    combination and run ids restart for it.
    """
    parts = []
    for v in variables:
        raw = read_observations(spark, data_dir, v)
        parts.append(daily_values(raw, v, members=members, period=period,
                                  positive_only=v in POSITIVE_ONLY_VARIABLES, kind=v))
    daily = parts[0]
    for extra in parts[1:]:
        daily = daily.unionByName(extra)
    restart = ["member_id"] if per_member else []
    ev = find_extremes(daily, Percentiles(tuple(float(p) for p in probabilities)),
                       min_duration=min_duration, combo=["event_kind"], group_restart=restart)
    labels = [percentile_label(p) for p in probabilities]
    return ev.select("lat", "lon", "time_list", "climate_index", "quant", "frequence",
                     "mean_climate_index", "group_id", "single_event_dur", "total_duration",
                     label_column(labels).alias("percentile"), "event_kind", "member_id")


def extremes_sweep(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """All members x p in (0.9, 0.95, 0.98) x (trefhtmx, prect) over
    2006-2015 in one job, each combination stored in its partition
    (percentile, event_kind, member_id).  Returns the stored table."""
    df = sweep_event_days(spark, data_dir, ["trefhtmx", "prect"], [0.9, 0.95, 0.98])
    ws = workspace or Workspace.fresh(spark)
    table = ws.table("extreme_events_sweep", layout="member").create_if_absent()
    table.append(df)
    return table.read().select("lat", "lon", "time_list", "climate_index", "quant", "frequence",
                               "mean_climate_index", "group_id", "single_event_dur",
                               "total_duration", "percentile", "event_kind", "member_id")


def archive_thresholds(archive: DataFrame, *, member_id: int | None, event_kind: str,
                       period_label: str, p: float) -> tuple[DataFrame, DataFrame]:
    """Usable stored thresholds for one member (NULL for ensemble-wide), variable,
    period and probability, plus the keys that cannot be used.

    The probability is compared after rounding to 2 places, so float noise
    in stored labels does not matter.  A cell with several rows or a NULL
    quant is unusable and gets no events.
    """
    member_match = F.col("member_id").isNull() if member_id is None else \
        (F.col("member_id") == int(member_id))
    sel = archive.where(member_match & (F.col("event_kind") == event_kind)
                        & (F.col("percentile_period") == period_label)
                        & (F.round(F.col("percentile"), 2) == F.round(F.lit(float(p)), 2)))
    per_cell = sel.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("quant").alias("quants"),
        F.max("quant").alias("quant"))
    usable = per_cell.where((F.col("rows") == 1) & (F.col("quants") == 1)).select("lat", "lon", "quant")
    rejected = per_cell.where((F.col("rows") != 1) | (F.col("quants") != F.col("rows"))) \
        .select("lat", "lon", "rows", (F.col("quants") < F.col("rows")).alias("has_null_quant"))
    return usable, rejected


def extremes_vs_baseline(spark: SparkSession, data_dir: str, member_id: int = 1, p: float = 0.98,
                         period_label: str = "1976-1-2005-12",
                         workspace: Workspace | None = None) -> DataFrame:
    """One member's 2006-2015 heat waves judged against archived thresholds of
    an earlier period, appended under (percentile_period, event_kind).

    Baseline keys with more than one row are reported in the workspace table
    ``baseline_rejected_keys``.  Returns the stored partition.
    """
    archive = read_table(spark, data_dir, "threshold_archive")
    usable, rejected = archive_thresholds(archive, member_id=member_id, event_kind="trefhtmx",
                                          period_label=period_label, p=p)
    daily = observed(spark, data_dir, "trefhtmx", members=[member_id], period=Period(2006, 2015, 1, 12))
    ev = find_extremes(daily, ThresholdTable(usable, keys=("lat", "lon")))
    df = ev.select(*EVENT_DAY_COLUMNS,
                   F.lit(float(p)).alias("percentile"),
                   F.lit(period_label).alias("percentile_period"),
                   F.lit("trefhtmx").alias("event_kind"))
    ws = workspace or Workspace.fresh(spark)
    rejected.write.mode("overwrite").saveAsTable(f"`{ws.database}`.`baseline_rejected_keys`")
    table = ws.table("extreme_events_vs_baseline", layout="period").create_if_absent()
    table.append(df.withColumn("member_id", F.when(F.col("member_id") > 0, F.col("member_id"))))
    out = table.read().where((F.col("percentile_period") == period_label)
                             & (F.col("event_kind") == "trefhtmx"))
    return out.select(*EVENT_DAY_COLUMNS, "percentile", "percentile_period", "event_kind")
