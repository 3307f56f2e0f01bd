"""Continuous ingestion of daily observation files with Structured Streaming.

Files arriving in a folder are read as a stream; every micro-batch is
upserted into the clean table (partitioned by member_id) with the same rules
as the batch ingest, and bad rows go to a quarantine folder per batch.  The
query's checkpoint records which files were processed, so a restart neither
loses nor repeats input; a batch that is replayed after a failure changes
nothing, because the upsert keeps the latest load per key and the quarantine
of a batch is overwritten, not appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from canicula.plans.ingest import SCHEMAS, merge_delivery, resolve_latest, write_clean
from canicula.plans.quality import clean_observations


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def upsert_batch(spark: SparkSession, batch: DataFrame, value_col: str, clean_path: str,
                 quarantine_path: str, batch_id: int, any_date: bool = False, by_date: bool = False) -> None:
    """Merge one micro-batch of raw rows into the clean table (see ``merge_delivery``)."""
    schema = SCHEMAS[value_col]
    cols = [f.name for f in schema.fields]
    if not _path_exists(spark, clean_path):
        good, bad = clean_observations(batch.select(*cols), value_col, any_date)
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        write_clean(resolve_latest(good, value_col, by_date), clean_path)
        return
    merge_delivery(spark, clean_path, batch, value_col, f"{quarantine_path}/batch={batch_id}", "overwrite", any_date, by_date)


def start_ingest_stream(spark: SparkSession, source_dir: str, value_col: str, clean_path: str,
                        quarantine_path: str, checkpoint_location: str, files_per_batch: int = 1):
    """Start the stream and process everything available now; returns the
    finished query.  Call again with the same checkpoint after new files
    arrive (or after a stop) to continue where it left off."""
    schema: T.StructType = SCHEMAS[value_col]
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, value_col, clean_path, quarantine_path, batch_id)

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
