"""Session helpers: sensible defaults for a local session, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "canicula") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "16g")
    )
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``;
    on a cluster this must be a shared file system.  It is never invented
    here: a session without one raises, so that no job silently falls back to
    a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Work out rows once and read them from then on.

    Like a checkpoint, but in columns: numbers that repeat along a series take
    a small part of the space that whole rows do.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create result tables when no path is given:
    ``canicula.output.dir`` if set, otherwise the session's warehouse."""
    root = spark.conf.get("canicula.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ship_code() -> None:
    """Send this package's functions to Python workers by value, so that
    pandas functions work on executors where the package is not installed."""
    import canicula
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(canicula)
