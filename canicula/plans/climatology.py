"""Jobs that judge days against what is usual, for the time of year or for the
yearly maxima of the whole ensemble, and yearly precipitation indices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicula.functions import day_number, percentile_of
from canicula.operators.events import number_runs
from canicula.plans.extremes import observed
from canicula.sources.observations import SERIES, SERIES_KEYS, gathered

K = list(SERIES_KEYS)


def calendar_day_warm_spells(spark: SparkSession, data_dir: str, p: float = 0.9, min_duration: int = 3,
                             around: int = 2) -> DataFrame:
    """Spells that are unusually warm for the time of year, winter included.

    A day is judged against the percentile of all years' values on its
    calendar day and the ``around`` days before and after it.  29 February is
    left out, so that every year has the same 365 calendar days.
    """
    leap_day = (F.month("date") == 2) & (F.dayofmonth("date") == 29)
    daily = observed(spark, data_dir, "trefhtmx").where(~leap_day)
    # All years' days on one calendar day share a row, and so one percentile.
    keys, place = gathered(daily, K), F.col("place")
    places = daily.groupBy(*keys, F.pmod(day_number("date", "noleap") - 1, F.lit(365)).alias("place")) \
        .agg(F.collect_list(F.struct("date", "value")).alias("days"))
    # Days next to New Year are also put on its other side, so no range has to wrap.
    shifts = F.array_compact(F.array(F.lit(0), F.when(place < around, 365), F.when(place >= 365 - around, -365)))
    near = Window.partitionBy(*keys).orderBy("place").rangeBetween(-around, around)
    judged = places.withColumn("shift", F.explode(shifts)).withColumn("place", place + F.col("shift")) \
        .withColumn("near", F.flatten(F.collect_list(F.col("days")["value"]).over(near))) \
        .where("shift = 0").withColumn("quant", percentile_of("near", p))
    warm = judged.select(*keys, "quant", F.inline("days")).where(F.col("value") >= F.col("quant"))
    spells = number_runs(warm, K, calendar="noleap").groupBy(*keys, "run_seq").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("duration"), F.avg("value").alias("mean_value"),
        F.avg(F.col("value") - F.col("quant")).alias("mean_excess"))
    return spells.where(F.col("duration") >= int(min_duration)).drop("run_seq", SERIES)


def ensemble_return_levels(spark: SparkSession, data_dir: str, return_periods: Sequence[int] = (10, 50)) -> DataFrame:
    """Per cell and variable, the level reached once in so many years.

    The yearly maxima of all members form one pool for each cell; the level of
    T years is the pool's percentile at ``1 - 1/T``.
    """
    parts = [observed(spark, data_dir, v).withColumn("event_kind", F.lit(v)) for v in ("trefhtmx", "prect")]
    yearly = parts[0].unionByName(parts[1]).groupBy("event_kind", *K, F.year("date").alias("year")) \
        .agg(F.max("value").alias("highest"))
    pools = yearly.groupBy("event_kind", "lat", "lon").agg(
        F.count_distinct("member_id").alias("members"), F.count(F.lit(1)).alias("maxima"),
        F.percentile("highest", [1 - 1 / t for t in return_periods]).alias("levels"))
    levels = F.arrays_zip(F.array(*[F.lit(int(t)) for t in return_periods]).alias("t"), F.col("levels"))
    return pools.withColumn("at", F.explode(levels)).select(
        "event_kind", "lat", "lon", F.col("at")["t"].alias("return_period"), "members", "maxima",
        F.col("at")["levels"].alias("level"))


MM_PER_DAY = 86_400_000  # of a rate in m/s


def yearly_precip_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, cell and calendar year: total precipitation in mm, the wettest
    day and five days, and the longest wet and dry spells.

    Missing days end a spell and a five-day window, and so does the end of the
    year.  All windows go through a series by date, so each is sorted once.
    """
    daily = observed(spark, data_dir, "prect", positive_only=False)
    keys = gathered(daily, K)
    by_date = Window.partitionBy(*keys).orderBy("date")
    wet, day, year = F.col("value") > 0, F.unix_date("date"), F.year("date")
    fifth, before = F.lag("date", 4).over(by_date), F.lag(F.struct("date", wet.alias("wet"))).over(by_date)
    goes_on = (F.unix_date(before["date"]) == day - 1) & (F.year(before["date"]) == year) & (before["wet"] == wet)
    days = daily.withColumn("wet", wet).withColumn("amount", F.when(wet, F.col("value") * MM_PER_DAY).otherwise(0.0)) \
        .withColumn("five", F.when((F.unix_date(fifth) == day - 4) & (F.year(fifth) == year), F.sum("amount").over(by_date.rowsBetween(-4, 0)))) \
        .withColumn("begins", F.when(~F.coalesce(goes_on, F.lit(False)), day)) \
        .withColumn("length", day - F.max("begins").over(by_date.rowsBetween(Window.unboundedPreceding, 0)) + 1)

    def longest(which):
        return F.coalesce(F.max(F.when(which, F.col("length"))), F.lit(0)).cast("int")
    return days.groupBy(*keys, year.alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if("wet").alias("wet_days"), F.sum("amount").alias("total"), F.max("amount").alias("max_1day"),
        F.max("five").alias("max_5day"), longest(F.col("wet")).alias("longest_wet"), longest(~F.col("wet")).alias("longest_dry")).drop(SERIES)
