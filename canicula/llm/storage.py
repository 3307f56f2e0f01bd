"""Intermediate tables in the shared folder, and global row numbers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage, so later stages neither recompute the rows nor
    depend on executors that may be lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order_by: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """Add each row's position in the given order, from 0, and return the row count.

    Rows are range-partitioned, sorted and stored with their position in the
    partition; the partitions' counts (one row each) then give the offsets.
    The rows move once and no task sees them all.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    local = stored(ranged.withColumn("_part", F.spark_partition_id())
                   .withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "numbered")
    counts = sorted((r._part, r.rows) for r in local.groupBy("_part").agg(F.count(F.lit(1)).alias("rows")).collect())
    bases, total = [], 0
    for part, rows in counts:
        bases.append((part, total))
        total += rows
    offsets = spark.createDataFrame(bases, "_part int, _base long")
    return local.join(F.broadcast(offsets), "_part") \
        .withColumn(name, F.col("_base") + F.col("_place")).drop("_part", "_place", "_base"), total
