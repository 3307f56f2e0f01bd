"""From raw long observation rows to clean daily series.

A raw table holds one row per member, cell and day *as loaded*: values may be
NaN or a fill value, rows may be repeated exactly, and some keys are
re-delivered later with a corrected value.  ``daily_values`` resolves all of
that into one row per member, cell and calendar date.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicula.functions import clean_value, in_period
from canicula.functions.columns import parse_time_text

SERIES_KEYS = ("member_id", "lat", "lon")

# A number that all rows of a series share.  Rows are gathered by it, because
# Spark does not recognise a partitioning by floating-point columns such as
# ``lat`` and would move the rows again for every window.
SERIES = "_series"


def with_series(df: DataFrame) -> DataFrame:
    return df.withColumn(SERIES, F.xxhash64(*SERIES_KEYS))


def gathered(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """``keys`` for grouping or windows, led by the series' number if ``df`` has it
    and the keys tell series apart.  The groups are the same; no row moves for them."""
    return [SERIES, *keys] if SERIES in df.columns and set(SERIES_KEYS) <= set(keys) else list(keys)


@dataclass(frozen=True)
class Period:
    """Years ``start_year..end_year`` and, inside every year, months
    ``start_month..end_month`` (a start after the end wraps the year end).
    ``Period()`` means all time."""

    start_year: int | None = None
    end_year: int | None = None
    start_month: int = 1
    end_month: int = 12

    def condition(self, time_col: str = "time"):
        return in_period(time_col, self.start_year, self.end_year, self.start_month, self.end_month)

    @property
    def is_all_time(self) -> bool:
        return self.start_year is None and self.end_year is None and \
            (self.start_month, self.end_month) == (1, 12)


ALL_TIME = Period()


def with_usual_names(raw: DataFrame, value_col: str, *, lat: str = "lat", lon: str = "lon",
                     time: str = "time") -> DataFrame:
    """Observations whose coordinate and time columns carry other names, under
    the names the jobs use; the value column keeps its own."""
    missing = [c for c in (lat, lon, time, value_col, "member_id", "loaded_at") if c not in raw.columns]
    if missing:
        raise ValueError(f"the observation table lacks columns {missing}")
    return raw.select("member_id", F.col(f"`{lat}`").alias("lat"), F.col(f"`{lon}`").alias("lon"),
                      F.col(f"`{time}`").alias("time"), "loaded_at", F.col(f"`{value_col}`").alias(value_col))


def read_own_observations(spark: SparkSession, path: str, value_col: str, *, lat: str = "lat", lon: str = "lon",
                          time: str = "time") -> DataFrame:
    """Observations from a user's CSV files with a header, under the names the jobs use.

    Columns are found by name, in any order.  A value that is no number, or
    no time, becomes NULL.  Files without ``loaded_at`` count as one load.
    """
    text = spark.read.option("header", True).csv(path)
    if "loaded_at" not in text.columns:
        text = text.withColumn("loaded_at", F.lit(None).cast("string"))
    named = with_usual_names(text, value_col, lat=lat, lon=lon, time=time)
    return named.select(F.col("member_id").try_cast("int").alias("member_id"), *[F.col(c).try_cast("double").alias(c) for c in ("lat", "lon")],
                        *[parse_time_text(F.col(c)).alias(c) for c in ("time", "loaded_at")],
                        F.col(f"`{value_col}`").try_cast("double").alias(value_col)).where(F.col("time").isNotNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], carry: Sequence[str] = ("time",),
                   value_col: str = "value", loaded_col: str = "loaded_at") -> DataFrame:
    """Keep one row per ``keys``: the latest ``loaded_col``; on a tie the larger
    value, NULL lowest.

    Written as a grouped ``max`` of a struct, so Spark combines repeats on the
    map side before the shuffle: a key delivered a million times moves as one
    row per task, not a million.
    """
    ordered = F.struct(F.col(loaded_col).alias("_l"), F.col(value_col).alias("_v"),
                       *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    picked = df.groupBy(*keys).agg(F.max(ordered).alias("_r"))
    return picked.select(*keys,
                         *[F.col(f"_r._c{i}").alias(c) for i, c in enumerate(carry)],
                         F.col("_r._v").alias(value_col),
                         F.col("_r._l").alias(loaded_col))


def latest_per_day(df: DataFrame, value_col: str = "value") -> DataFrame:
    """The row of each series and date that ``latest_per_key`` keeps, with its ``date``;
    rows are gathered by series and sorted by date."""
    # Adding zero turns -0.0 into 0.0, as grouping does.
    rows = with_series(df.withColumns({c: F.col(c) + F.lit(0.0) for c in ("lat", "lon")}))
    # What repeats from day to day stands together, so that moved rows compress well; the date follows from the time.
    same = [SERIES, *SERIES_KEYS, "loaded_at"]
    rows = rows.select(*same, *[c for c in rows.columns if c not in same]).repartition(SERIES).withColumn("date", F.to_date("time"))
    w = Window.partitionBy(SERIES, *SERIES_KEYS).orderBy("date", F.desc("loaded_at"), F.desc(value_col), F.desc("time"))
    day = F.struct("date")  # not null, even if the date is
    return rows.withColumn("_again", day.eqNullSafe(F.lag(day).over(w))).where(~F.col("_again")).drop("_again", "loaded_at")


def daily_values(raw: DataFrame, value_col: str, *, members: Iterable[int] | None = None,
                 period: Period = ALL_TIME, positive_only: bool = False,
                 keep_nulls: bool = False, kind: str | None = None) -> DataFrame:
    """One row per member, cell and calendar date with the value to analyse.

    Output columns: ``[event_kind,] member_id, lat, lon, date, time, value`` and
    the series' number (see ``gathered``).

    * NaN and fill values become NULL.
    * ``members`` and ``period`` filter before anything else, so they reach
      the Parquet scan.
    * Per member, cell and date the latest-loaded row wins (tie: larger
      value, NULL lowest); a late NULL therefore hides an earlier value.
    * ``positive_only`` then keeps values above zero only (wet days); the
      removed days end runs like missing ones.
    * Rows whose value is NULL are dropped unless ``keep_nulls``; they never
      count toward a threshold and are never extreme.
    * Rows move once, to gather each series, and are sorted once, by day and
      load; windows over whole series need no more of either.
    """
    df = raw.select("member_id", "lat", "lon", "time", "loaded_at",
                    clean_value(F.col(value_col)).alias("value"))
    if members is not None:
        df = df.where(F.col("member_id").isin([int(m) for m in members]))
    if not period.is_all_time:
        df = df.where(period.condition("time"))
    out = latest_per_day(df)
    if positive_only:
        out = out.where(F.col("value") > 0)
    elif not keep_nulls:
        out = out.where(F.col("value").isNotNull())
    cols = [*SERIES_KEYS, "date", "time", "value", SERIES]
    if kind is not None:
        return out.select(F.lit(kind).alias("event_kind"), *cols)
    return out.select(*cols)
