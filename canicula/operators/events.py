"""Thresholds, hot days, runs and events: the core of every extremes job.

The plan, for series keyed by ``keys`` (for example member, lat, lon):

1. one exchange on the series key; a window computes each series'
   threshold(s) (exact percentile, linear interpolation at ``(n - 1) p``);
2. rows below every threshold are dropped at once, so only a few percent of
   the rows reach the ordering step;
3. gaps and islands: a hot day starts a run unless the previous hot day of
   the same series is exactly one day earlier; a running sum of starts
   numbers the runs of each series 1, 2, ...;
4. run lengths, the minimum-duration rule and per-series metrics are windows
   over the same partitioning, computed before the hot rows are
   stored, so they add no exchange;
5. job-wide run ids (``group_id``) add a distributed prefix sum over one row
   per series (the series' first hot day, which carries its run count).

Several thresholds (a percentile sweep, a threshold sweep) are evaluated in
the same pass: each hot (row, threshold) pair becomes one row tagged with the
threshold's index ``ci``, and ``ci`` joins the series key from then on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicula.functions import day_number
from canicula.operators.ordinals import exclusive_running_total
from canicula.session import stored
from canicula.sources.observations import SERIES, gathered


@dataclass(frozen=True)
class Percentiles:
    """Per-series percentile thresholds at the given probabilities.

    ``method="exact"`` interpolates linearly at ``(n - 1) p`` (100, 200, 300 at
    0.3 gives 160).  ``method="approx"`` uses Spark's approximate percentile,
    which returns an observed value (100 for the same input) and is cheaper
    on very long series.  ``sample`` is an optional SQL condition choosing
    the rows the percentile is taken from (for example a baseline period);
    all rows are still compared against it.
    """

    probabilities: tuple[float, ...]
    method: str = "exact"
    accuracy: int = 10000
    sample: str | None = None

    def __post_init__(self):
        if not self.probabilities:
            raise ValueError("at least one probability is needed")
        for p in self.probabilities:
            if not 0.0 <= float(p) <= 1.0:
                raise ValueError(f"probability {p} outside [0, 1]")
        if self.method not in ("exact", "approx"):
            raise ValueError("method is 'exact' or 'approx'")


@dataclass(frozen=True)
class FixedThresholds:
    """One or more absolute thresholds, the same for every series."""

    values: tuple[float, ...]


@dataclass(frozen=True)
class ThresholdTable:
    """Thresholds supplied per series in a DataFrame with the series keys and
    a ``quant`` column.  Keys must be unique; a series without a row gets no
    events.

    With ``index`` the table holds up to ``count`` thresholds per series, one
    per value 0, 1, ... of that column (keys and index unique); they are
    evaluated in one pass like the probabilities of a percentile sweep, and
    a missing (series, index) pair gives that index no events.
    """

    table: DataFrame = field(compare=False)
    keys: tuple[str, ...] = ("lat", "lon")
    index: str | None = None
    count: int = 1


@dataclass(frozen=True)
class ThresholdColumn:
    """Thresholds already present on every row in column ``name``."""

    name: str = "quant"


def percentile_expr(value: str, spec: Percentiles) -> Column:
    probs = [float(p) for p in spec.probabilities]
    v = F.col(value) if spec.sample is None else F.when(F.expr(spec.sample), F.col(value))
    if spec.method == "exact":
        return F.percentile(v, probs)
    return F.percentile_approx(v, probs, spec.accuracy)


def hot_days(daily: DataFrame, keys: Sequence[str], threshold, value: str = "value",
             order: str = "date") -> DataFrame:
    """Keep the (row, threshold) pairs whose value is at or above the threshold.

    Adds ``ci`` (index of the threshold, from 0) and ``quant``.  A NULL value
    or a NULL threshold is never hot.
    """
    keys = list(keys)
    if isinstance(threshold, Percentiles):
        whole = Window.partitionBy(*gathered(daily, keys)).orderBy(order) \
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        quants = percentile_expr(value, threshold).over(whole)
        df = daily.withColumn("_q", quants)
    elif isinstance(threshold, FixedThresholds):
        df = daily.withColumn("_q", F.array(*[F.lit(float(v)) for v in threshold.values]))
    elif isinstance(threshold, ThresholdColumn):
        df = daily.withColumn("_q", F.array(F.col(threshold.name).cast("double")))
    elif isinstance(threshold, ThresholdTable):
        tkeys = list(threshold.keys)
        if threshold.index is None:
            table = threshold.table.select(*tkeys, F.array(F.col("quant").cast("double")).alias("_q"))
        else:
            # At most ``count`` entries per series, so the map is bounded.
            entries = F.struct(F.col(threshold.index).cast("int"), F.col("quant").cast("double"))
            per = threshold.table.groupBy(*tkeys).agg(F.map_from_entries(F.collect_list(entries)).alias("_m"))
            positions = F.sequence(F.lit(0), F.lit(int(threshold.count) - 1))
            table = per.select(*tkeys, F.transform(positions, lambda i: F.col("_m")[i]).alias("_q"))
        df = daily.join(table, tkeys, "inner")
    else:
        raise TypeError(f"unsupported threshold {threshold!r}")
    # Most days are below every threshold and go before pairs are made.
    return df.where(F.col(value) >= F.array_min("_q")).select("*", F.posexplode("_q").alias("_ci", "_quant")) \
        .where(F.col(value) >= F.col("_quant")) \
        .withColumn("ci", F.col("_ci")).withColumn("quant", F.col("_quant")).drop("_q", "_ci", "_quant")


def number_runs(hot: DataFrame, series: Sequence[str], order: str = "date",
                calendar: str = "gregorian") -> DataFrame:
    """Number runs of consecutive days within each series.

    Adds ``day`` (calendar day number), ``run_start`` (1 on the first day of a
    run) and ``run_seq`` (1 for the series' first run, 2 for the next...).
    A missing day, a removed day or a day below the threshold ends a run,
    because only hot days are present.
    """
    w = Window.partitionBy(*gathered(hot, series)).orderBy("day")
    prev = F.lag("day").over(w)
    df = hot.withColumn("day", day_number(F.col(order), calendar))
    df = df.withColumn("run_start",
                       F.when(prev.isNull() | ((F.col("day") - prev) != 1), 1).otherwise(0))
    return df.withColumn("run_seq",
                         F.sum("run_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def add_run_lengths(runs: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add ``run_length``: the number of days of the row's run."""
    return runs.withColumn("run_length",
                           F.count(F.lit(1)).over(Window.partitionBy(*gathered(runs, series), "run_seq")))


def mark_event_days(daily: DataFrame, keys: Sequence[str], p: float, min_duration: int = 3) -> DataFrame:
    """Every day of each series with ``in_event``: whether it belongs to a run of
    at least ``min_duration`` consecutive days at or above the series' percentile.

    For questions that also count the other days.  All windows share the
    partitioning by series, so one scan and one exchange serve both counts.
    """
    hot = F.col("value") >= F.percentile("value", float(p)).over(Window.partitionBy(*gathered(daily, keys)))
    return mark_long_runs(daily, keys, hot, "in_event", min_duration)


def mark_long_runs(daily: DataFrame, keys: Sequence[str], hot: Column, out: str, min_duration: int = 3) -> DataFrame:
    """Add ``out`` to every day of each series: whether it belongs to a run of at
    least ``min_duration`` consecutive days that are ``hot``.  Null is not hot."""
    keys = gathered(daily, keys)
    place = F.row_number().over(Window.partitionBy(*keys, "_hot").orderBy("date"))
    length = F.count(F.lit(1)).over(Window.partitionBy(*keys, "_hot", "_run"))
    return daily.withColumn("_hot", F.coalesce(hot, F.lit(False))).withColumn("_run", F.unix_date("date") - place) \
        .withColumn(out, F.col("_hot") & (length >= int(min_duration))).drop("_hot", "_run")


# Columns ``annotate_runs`` adds to every hot row.
RUN_ANNOTATIONS = ("run_length", "frequence", "total_duration", "mean_climate_index", "series_runs")


def annotate_runs(runs: DataFrame, series: Sequence[str], min_duration: int | Column) -> DataFrame:
    """Add to every hot row its run's length and its series' metrics under the
    minimum-duration rule: ``frequence`` (events), ``total_duration`` (event
    days), ``mean_climate_index`` (mean value over all event days, NULL
    without events) and ``series_runs`` (hot runs of any length).

    The metrics are conditional aggregates over all hot rows of the series,
    so they are windows on the partitioning ``number_runs`` already has and
    need no exchange; filtering to events afterwards changes no value.
    ``min_duration`` is a number, or a column that is the same for all rows
    of a series.
    """
    runs = runs.drop(*[c for c in RUN_ANNOTATIONS if c in runs.columns])
    is_event = F.col("run_length") >= min_duration
    sw = Window.partitionBy(*gathered(runs, series))
    return (add_run_lengths(runs, series)
            .withColumn("frequence", F.sum(F.when(is_event, F.col("run_start")).otherwise(0)).over(sw))
            .withColumn("total_duration", F.sum(F.when(is_event, 1).otherwise(0)).over(sw))
            .withColumn("mean_climate_index", F.avg(F.when(is_event, F.col("value"))).over(sw))
            .withColumn("series_runs", F.max("run_seq").over(sw)))


def keep_events(runs: DataFrame, series: Sequence[str], min_duration: int) -> DataFrame:
    """Keep days of runs lasting at least ``min_duration`` days, with the
    run length and series metrics of ``annotate_runs``."""
    return annotate_runs(runs, series, min_duration).where(F.col("run_length") >= int(min_duration))


def series_run_counts(runs: DataFrame, series: Sequence[str]) -> DataFrame:
    """One row per series with ``_runs``, its number of hot runs.  Annotated
    runs give it without an aggregate: the series' first hot day (run 1,
    first day) already carries the count."""
    if "series_runs" in runs.columns:
        first = (F.col("run_seq") == 1) & (F.col("run_start") == 1)
        return runs.where(first).select(*series, F.col("series_runs").alias("_runs"))
    return runs.groupBy(*series).agg(F.max("run_seq").alias("_runs"))


def add_group_ids(events: DataFrame, runs: DataFrame, series: Sequence[str],
                  order: Sequence[str], restart: Sequence[str] = ()) -> DataFrame:
    """Add ``group_id``: the rank of each run among *all* hot runs (any length)
    ordered by ``order`` (for example member, lat, lon) and start date, from 1,
    restarting for every ``restart`` group (for example each threshold).

    The rank is the number of runs in earlier series plus the run's number in
    its own series; the earlier-series count is a distributed prefix sum.
    """
    per_series = series_run_counts(runs, series)
    offsets = exclusive_running_total(per_series, "_runs", order_by=list(order),
                                      restart_by=list(restart), out="_offset")
    return events.join(offsets.drop("_runs"), list(series), "inner") \
        .withColumn("group_id", (F.col("_offset") + F.col("run_seq")).cast("long")) \
        .drop("_offset")


def run_table(runs: DataFrame, series: Sequence[str], order: str = "date") -> DataFrame:
    """One row per run of hot days: ``run_seq``, ``start_date``, ``end_date``,
    ``length``, ``mean_value``, ``max_value`` and the run's ``quant``."""
    return runs.groupBy(*series, "run_seq").agg(
        F.min(order).alias("start_date"), F.max(order).alias("end_date"),
        F.count(F.lit(1)).alias("length"), F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"), F.first("quant").alias("quant"))


@dataclass
class Detection:
    """Result of ``detect``: hot-day runs annotated with run lengths and
    series metrics (stored), and the series key."""

    runs: DataFrame
    series: list[str]
    min_duration: int | Column

    def events(self) -> DataFrame:
        """Days of runs lasting at least the minimum duration."""
        return self.runs.where(F.col("run_length") >= self.min_duration)

    def events_with_ids(self, order: Sequence[str], restart: Sequence[str] = ()) -> DataFrame:
        return add_group_ids(self.events(), self.runs, self.series, order, restart)

    def run_list(self) -> DataFrame:
        """All hot runs, any length (see ``run_table``)."""
        return run_table(self.runs, self.series)

    def event_list(self) -> DataFrame:
        """Runs lasting at least the minimum duration."""
        return self.run_list().where(F.col("length") >= self.min_duration)


def detect(daily: DataFrame, keys: Sequence[str], threshold, min_duration: int = 3,
           calendar: str = "gregorian", combo: Sequence[str] = (),
           checkpoint: bool = True) -> Detection:
    """Thresholds, hot days, numbered runs, run lengths and series metrics
    for series keyed by ``keys``.

    ``combo`` lists columns that already split the input into independent
    runs (for example ``event_kind``); they lead the series key together with
    the threshold index ``ci``.  The hot-day runs, a few percent of the
    input, are stored so that the event days and the run-id offsets
    read them without recomputing the scan and its shuffles.
    """
    base_keys = [*combo, *keys]
    hot = hot_days(daily, base_keys, threshold)
    series = [*combo, "ci", *keys]
    runs = annotate_runs(number_runs(hot, series, calendar=calendar), series, min_duration)
    if checkpoint:
        runs = stored(runs.drop(SERIES))
    return Detection(runs=runs, series=series, min_duration=int(min_duration))
