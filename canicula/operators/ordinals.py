"""Distributed running totals over a global order.

Job-wide run ids number every run of a whole job in key order, which
is a prefix sum over one row per series.  A window without ``PARTITION BY``
would run that sum in a single task; instead the rows are range-partitioned
on the order, each partition sums locally, and the partition totals (one row
per partition, a size fixed by the partition count) are broadcast back as
offsets.  With restart groups, the partition totals are kept per group, so each
group's sum starts from zero without a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_running_total(df: DataFrame, weight: str, order_by: Sequence[str],
                            restart_by: Sequence[str] = (), out: str = "offset",
                            partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows that come strictly
    before this one in ``order_by``, restarting for every ``restart_by`` group.

    ``order_by`` together with ``restart_by`` must identify a row.  The range
    partitioned input is checkpointed so that the partition numbers seen by
    the local sums and by the partition totals are the same rows even if a
    stage is recomputed after an executor loss.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(restart_by)
    keys = [*group, *order_by]
    ranged = (df.repartitionByRange(n, *keys)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    before = Window.partitionBy("_pid", *group).orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    # One row per partition and group.  The input is range partitioned with
    # the group leading, so each group covers a contiguous run of partitions
    # and there are at most partitions + groups rows: the broadcast side is
    # bounded by the partition count and the number of groups, not the data.
    totals = ranged.groupBy("_pid", *group).agg(F.sum(weight).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_pid", *group,
                          F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    return local.join(F.broadcast(bases), ["_pid", *group], "inner") \
        .withColumn(out, (F.col("_base") + F.col("_local")).cast("long")) \
        .drop("_pid", "_local", "_base")
