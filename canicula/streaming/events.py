"""Incremental fixed-threshold event detection over arriving daily rows.

Each micro-batch is first upserted into a clean daily table, partitioned by
member and year (latest load per date wins, so late corrections can arrive in
any order).  Then the runs of hot days of the members and years that the batch
touched are found again and stored under the batch id; no other year is read.
Events follow from the stored runs, joined across New Year, so a late row can
extend, split, join or remove them.

The store is append-only.  A batch is logged after its runs are written, and
readers use logged runs only; of a batch that was replayed after a stop, they
use one attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicula.operators.run_blocks import RUN_COLUMNS, events_over_years, yearly_runs
from canicula.plans.ingest import read_partitions, touched_partitions
from canicula.session import ensure_checkpoint_dir
from canicula.sources.observations import SERIES_KEYS
from canicula.sources.sinks import clustered
from canicula.sources.tables import TMAX_SCHEMA
from canicula.streaming.ingest import upsert_batch

K = list(SERIES_KEYS)
LOG = "member_id int, year int, batch_id int, attempt string"
RUNS = "member_id int, lat double, lon double, year int, start_day long, end_day long, days long, total double, attempt string"
EVENT_COLUMNS = [*K, "start_date", "end_date", "duration", "mean_value"]


def start_event_stream(spark: SparkSession, source_dir: str, clean_path: str, events_path: str,
                       quarantine_path: str, checkpoint_location: str, threshold: float = 305.0,
                       files_per_batch: int = 1):
    """Process everything available now; call again to continue."""
    ensure_checkpoint_dir(spark)
    stream = (spark.readStream.schema(TMAX_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, "trefhtmx", clean_path, quarantine_path, batch_id, any_date=True, by_date=True)
        touched, attempt = touched_partitions(batch), uuid.uuid4().hex
        daily = read_partitions(spark, clean_path, "trefhtmx", touched).withColumnRenamed("trefhtmx", "value")
        runs = yearly_runs(daily, K, threshold).withColumn("attempt", F.lit(attempt))
        clustered(runs, ["member_id"]).write.mode("append").partitionBy("member_id").parquet(f"{events_path}/runs")
        spark.createDataFrame([(*pair, int(batch_id), attempt) for pair in touched], LOG).coalesce(1) \
            .write.mode("append").parquet(f"{events_path}/log")

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _logged_runs(spark: SparkSession, events_path: str, held: DataFrame) -> DataFrame:
    """Stored runs of the attempts in ``held``, which has a row for each member, year and batch at most."""
    runs = spark.read.schema(RUNS).parquet(f"{events_path}/runs")
    return runs.join(F.broadcast(held), ["member_id", "year", "attempt"]).select(
        *[c for c in held.columns if c not in ("member_id", "year", "attempt")], *K, "year", *RUN_COLUMNS)


def _attempts(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(f"{events_path}/log") \
        .groupBy("member_id", "year", "batch_id").agg(F.min("attempt").alias("attempt"))


def read_events(spark: SparkSession, events_path: str, min_duration: int = 3) -> DataFrame:
    """Current events: those of the latest runs of every member and year."""
    latest = _attempts(spark, events_path).groupBy("member_id", "year") \
        .agg(F.max_by("attempt", "batch_id").alias("attempt"))
    return events_over_years(_logged_runs(spark, events_path, latest), K, min_duration).select(*EVENT_COLUMNS)


def events_after_each_batch(spark: SparkSession, events_path: str, last_batch: int, min_duration: int = 3) -> DataFrame:
    """The event table as it stood after every batch up to ``last_batch``, with ``batch_id``.

    The runs of a member and year hold from the batch that found them until the
    next one that touched that year.
    """
    following = F.lead("batch_id").over(Window.partitionBy("member_id", "year").orderBy("batch_id"))
    held = _attempts(spark, events_path) \
        .withColumn("until", F.coalesce(following - 1, F.lit(int(last_batch)))) \
        .select("member_id", "year", "attempt", F.explode(F.sequence("batch_id", "until")).alias("batch_id"))
    runs = _logged_runs(spark, events_path, held)
    return events_over_years(runs, ["batch_id", *K], min_duration).select("batch_id", *EVENT_COLUMNS)
