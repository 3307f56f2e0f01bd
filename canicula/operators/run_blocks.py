"""Runs of hot days in tables that are stored by year, found without moving daily rows.

A *partial run* says where a run of hot days starts and ends, how many days it
has and what their values add up to.  Partial runs merge like sums: two that
touch become one.  So every task shortens the rows it reads to partial runs,
only these move to complete the runs of each year, and of the yearly runs only
those that reach 1 January or 31 December have to meet runs of other years.

Yearly runs can be stored.  When days of one year change, that year alone is
read again; events over all years follow from the stored runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canicula.session import ship_code

BLOCK = "year"
RUN_COLUMNS = ["start_day", "end_day", "days", "total"]


def _partial_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        day, value = batch.column("day").to_numpy().astype(np.int64), batch.column("value").to_numpy()
        order = np.lexsort((day, *reversed(columns)))
        day, value = day[order], value[order]
        begins = np.append(True, np.diff(day) != 1)[:len(day)]
        for c in columns:
            begins[1:] |= c[order][1:] != c[order][:-1]
        heads = np.flatnonzero(begins)
        if len(heads):
            days = np.diff(np.append(heads, len(day)))
            first = pa.array(order[heads])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k).take(first) for k in keys], pa.array(day[heads]), pa.array(day[heads] + days - 1), pa.array(days),
                 pa.array(np.add.reduceat(value, heads))], names=[*keys, *RUN_COLUMNS])


def partial_runs(hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shorten hot days (``keys``, ``day``, ``value``; one row per day, no nulls)
    to runs where they lie.  Rows stored by series and day give few, long runs;
    any other order gives more of them, and the same result once joined."""
    ship_code()
    fields = [hot.schema[k] for k in keys]
    schema = T.StructType([*fields, *[T.StructField(c, T.LongType()) for c in RUN_COLUMNS[:3]], T.StructField("total", T.DoubleType())])
    return hot.select(*keys, "day", "value").mapInArrow(lambda batches: _partial_runs(batches, list(keys)), schema)


def join_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make one run of those that follow each other without a day between."""
    w = Window.partitionBy(*keys).orderBy("start_day")
    apart = F.coalesce(F.col("start_day") - F.lag("end_day").over(w) != 1, F.lit(True))
    numbered = runs.withColumn("_apart", apart.cast("int")) \
        .withColumn("_run", F.sum("_apart").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("start_day").alias("start_day"), F.max("end_day").alias("end_day"),
        F.sum("days").alias("days"), F.sum("total").alias("total")).select(*keys, *RUN_COLUMNS)


def yearly_runs(daily: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Runs of days at or above ``threshold`` within each year, for each series.

    ``daily`` holds one row per series and day, with ``time`` and ``value``.
    A run that crosses New Year ends on 31 December and starts anew.
    """
    hot = daily.where(F.col("value") >= float(threshold)) \
        .select(*keys, F.year("time").alias(BLOCK), F.unix_date(F.to_date("time")).alias("day"), "value")
    return join_runs(partial_runs(hot, [*keys, BLOCK]), [*keys, BLOCK])


def events_over_years(runs: DataFrame, keys: Sequence[str], min_duration: int = 3) -> DataFrame:
    """Events from yearly runs: ``start_date, end_date, duration, mean_value``.

    Runs that reach neither end of their year are complete and stay where they are.
    """
    year_ends = [F.unix_date(F.make_date(F.col(BLOCK), F.lit(m), F.lit(d))) for m, d in ((1, 1), (12, 31))]
    open_ = (F.col("start_day") == year_ends[0]) | (F.col("end_day") == year_ends[1])
    whole = runs.where(~open_).select(*keys, *RUN_COLUMNS).unionByName(join_runs(runs.where(open_), keys))
    return whole.where(F.col("days") >= int(min_duration)).select(
        *keys, F.date_from_unix_date(F.col("start_day").cast("int")).alias("start_date"),
        F.date_from_unix_date(F.col("end_day").cast("int")).alias("end_date"),
        F.col("days").cast("int").alias("duration"), (F.col("total") / F.col("days")).alias("mean_value"))
