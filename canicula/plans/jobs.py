"""Job-history analytics: status counts, run times, costs and their
distribution, over a listing of warehouse jobs.

A job listing may name a job twice (identical rows); every job counts once.
Run times are end minus start in seconds, fractions and whole days included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.functions import zoneless
from canicula.operators.ordinals import exclusive_running_total
from canicula.sources.sinks import Workspace, clustered, new_run_path
from canicula.sources.tables import read_table


def job_seconds(start: str = "start_time", end: str = "end_time"):
    """Elapsed seconds between two timestamps; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6)


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per job id (repeated listings are copies), with ``seconds``."""
    listing = read_table(spark, data_dir, "job_history").dropDuplicates(["job_id"])
    return listing.withColumn("seconds", job_seconds())


def load_job_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean job table, one row per job with its full query text and elapsed
    seconds, written partitioned by the date of start_time."""
    out = jobs(spark, data_dir).withColumnRenamed("seconds", "elapsed_seconds") \
        .withColumn("start_date", F.to_date("start_time"))
    target = path or new_run_path(spark, "job-history")
    clustered(out, ["start_date"]).write.mode("overwrite").partitionBy("start_date").parquet(target)
    stored = spark.read.parquet(target)
    return stored.select("job_id", "status", "start_time", "end_time", "cpu_cost", "memory_cost",
                         "sql_text", "elapsed_seconds")


def job_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many jobs exist, finished, and are still running or waiting."""
    s = F.col("status")

    def n(cond):
        return F.count_if(cond).cast("long")
    return jobs(spark, data_dir).agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        n(s.isin("SUCCESS", "FAILED", "CANCELLED")).alias("terminated"),
        n(s == "RUNNING").alias("running"), n(s == "WAITING").alias("waiting"),
        n(s == "SUCCESS").alias("succeeded"), n(s == "FAILED").alias("failed"),
        n(s == "CANCELLED").alias("cancelled"))


def job_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many jobs ran at the same time, from each moment at which one
    started or ended until the next, and whether that was the peak.

    A job still running has no end yet; a waiting one doesn't run, nor does
    one without an end or with an end not after its start.  The count is a
    running total over all moments, summed in parts of the time range.
    """
    listing = jobs(spark, data_dir)
    runs = (F.col("status") == "RUNNING") | ((F.col("status") != "WAITING") & (F.col("end_time") > F.col("start_time")))
    starts = F.struct(F.col("start_time").alias("moment"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
    ends = F.when(F.col("status") != "RUNNING", F.struct(F.col("end_time").alias("moment"), F.lit(0).alias("started"), F.lit(1).alias("ended")))
    moments = listing.where(runs).select(F.inline(F.array_compact(F.array(starts, ends)))) \
        .groupBy("moment").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended")) \
        .withColumn("change", F.col("started") - F.col("ended"))
    counted = exclusive_running_total(moments, "change", ["moment"], out="before") \
        .withColumn("running", F.col("before") + F.col("change"))
    peak = counted.agg(F.max("running")).first()[0]
    return counted.select("moment", "started", "ended", "running", (F.col("running") == F.lit(peak)).alias("is_peak"))


def job_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed time of every job in seconds, minutes and hours."""
    return jobs(spark, data_dir).select(
        "job_id", "status", "start_time", "seconds", (F.col("seconds") / 60).alias("minutes"),
        (F.col("seconds") / 3600).alias("hours"))


def recent_finished(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """The ``n`` finished jobs with the latest start (ties: larger job id)."""
    done = jobs(spark, data_dir).where(F.col("end_time").isNotNull())
    return done.orderBy(F.col("start_time").desc(), F.col("job_id").desc()).limit(int(n))


def job_recent_sample(spark: SparkSession, data_dir: str, n: int = 400, k: int = 30) -> DataFrame:
    """A repeatable sample of k of the n most recent finished jobs, ordered by
    start: the k candidates with the smallest hash of their job id."""
    cand = recent_finished(spark, data_dir, n)
    picked = cand.orderBy(F.xxhash64("job_id"), F.col("job_id")).limit(int(k))
    return picked.select("job_id", "start_time", "seconds").orderBy("start_time", "job_id")


def job_runtime_summary(spark: SparkSession, data_dir: str, n: int = 100, k: int = 100) -> DataFrame:
    """Mean, longest and serial-time estimate (sum x n / k) of the n most recent
    finished jobs, in seconds and minutes."""
    cand = recent_finished(spark, data_dir, n)
    if k < n:
        cand = cand.orderBy(F.xxhash64("job_id"), F.col("job_id")).limit(int(k))
    s = F.col("seconds")
    out = cand.agg(F.count(F.lit(1)).cast("long").alias("jobs"), F.avg(s).alias("mean_seconds"),
                   F.max(s).alias("max_seconds"),
                   (F.sum(s) * F.lit(float(n)) / F.lit(float(k))).alias("serial_seconds"))
    for c in ("mean", "max", "serial"):
        out = out.withColumn(f"{c}_minutes", F.col(f"{c}_seconds") / 60)
    return out


def job_cost_summary(spark: SparkSession, data_dir: str,
                     start: _dt.datetime = _dt.datetime(2023, 7, 1),
                     end: _dt.datetime = _dt.datetime(2023, 8, 1),
                     workspace: Workspace | None = None) -> DataFrame:
    """Cost of the successful jobs started in ``[start, end)``: count, wall
    span, total and shortest run time, CPU and memory sums.  The window's
    other jobs are stored in the workspace table ``other_jobs``."""
    j = jobs(spark, data_dir)
    in_window = j.where((F.col("start_time") >= zoneless(start)) & (F.col("start_time") < zoneless(end)))
    ok = (F.col("status") == "SUCCESS") & F.col("end_time").isNotNull()
    ws = workspace or Workspace.fresh(spark)
    in_window.where(~ok).select("job_id", "status") \
        .write.mode("overwrite").saveAsTable(f"`{ws.database}`.`other_jobs`")
    good = in_window.where(ok)
    return good.agg(
        F.count(F.lit(1)).cast("long").alias("jobs"),
        (F.timestamp_diff("MICROSECOND", F.min("start_time"), F.max("end_time")) / F.lit(1e6))
        .alias("span_seconds"),
        F.sum("seconds").alias("total_seconds"), F.min("seconds").alias("min_seconds"),
        F.sum("cpu_cost").cast("long").alias("cpu_cost"),
        F.sum("memory_cost").cast("long").alias("memory_cost"))


def job_runtime_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Successful job run times in equal-width bins between their minimum and
    maximum (the maximum falls in the last bin), empty bins included."""
    vals = jobs(spark, data_dir).where((F.col("status") == "SUCCESS") & F.col("end_time").isNotNull()) \
        .select("seconds")
    lo = vals.select(F.min("seconds")).scalar()
    hi = vals.select(F.max("seconds")).scalar()
    nb = int(bins)
    width = (hi - lo) / F.lit(float(nb))
    raw_bin = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("seconds") - lo) / width) + 1, F.lit(nb)))
    counts = vals.groupBy(raw_bin.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("jobs"))
    domain = vals.sparkSession.range(1, nb + 1).select(F.col("id").cast("int").alias("bin"))
    out = domain.join(counts, "bin", "left")
    return out.select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                      (lo + F.col("bin") * width).alias("upper"),
                      F.coalesce(F.col("jobs"), F.lit(0)).cast("long").alias("jobs"))


# The partition that an insert statement writes to; white space may vary.
INSERT_TARGET = (r"(?i)\bINSERT\s+INTO\s+(\S+?)\s*PARTITION\s*\(\s*percentile\s*=\s*(\d+)\s*,"
                 r"\s*event_kind\s*=\s*'([^']*)'\s*,\s*member_id\s*=\s*(\d+)\s*\)")


def partition_load_audit(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Result partitions that a sweep left missing or appended more than once,
    by the jobs' query texts.

    Inserts append, so a partition is ``stored`` after one successful job and
    ``doubled`` after more; without one it is ``pending`` or ``missing``.  Jobs
    that name no target are stored in the workspace table ``jobs_without_target``.
    """
    listed = jobs(spark, data_dir)
    targeted = F.coalesce(F.col("sql_text").rlike(INSERT_TARGET), F.lit(False))
    ws = workspace or Workspace.fresh(spark)
    listed.where(~targeted).select("job_id", "status").write.mode("overwrite") \
        .saveAsTable(f"`{ws.database}`.`jobs_without_target`")

    def part(group: int):
        return F.regexp_extract("sql_text", INSERT_TARGET, group)
    succeeded, unfinished = F.col("succeeded"), F.col("unfinished")
    state = F.when(succeeded > 1, "doubled").when(succeeded == 1, "stored").when(unfinished > 0, "pending").otherwise("missing")
    done = F.col("status") == "SUCCESS"
    return listed.where(targeted).groupBy(
        part(1).alias("table_name"), part(2).cast("int").alias("percentile"), part(3).alias("event_kind"),
        part(4).cast("int").alias("member_id")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(done).alias("succeeded"),
        F.count_if(F.col("status").isin("RUNNING", "WAITING")).alias("unfinished"),
        F.max(F.when(done, F.col("end_time"))).alias("last_success")).withColumn("state", state)
