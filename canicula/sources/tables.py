"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder; the folder is always an argument.  Declared schemas are used where a
job must reject files whose columns or types differ.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TMAX_SCHEMA = T.StructType([
    T.StructField("member_id", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("trefhtmx", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PRECIP_SCHEMA = T.StructType([
    T.StructField("member_id", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("prect", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

JOB_HISTORY_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("cpu_cost", T.LongType()),
    T.StructField("memory_cost", T.LongType()),
    T.StructField("sql_text", T.StringType()),
])

# Which observation table and value column each variable lives in.
VARIABLE_TABLES = {"trefhtmx": "tmax_daily", "prect": "precip_daily"}

# Variables whose thresholds count only values above zero (wet days).
POSITIVE_ONLY_VARIABLES = ("prect",)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_validated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset and fail unless every file's columns and types are exactly
    ``schema`` (names, order-insensitive, and types)."""
    df = spark.read.parquet(path)
    wanted = {f.name: f.dataType for f in schema.fields}
    # One file's schema does not speak for the others, so each is read from its footer.
    with ThreadPoolExecutor(16) as pool:
        schemas = pool.map(lambda file: spark.read.parquet(file).schema, df.inputFiles())
        others = [s for s in ({f.name: f.dataType for f in s.fields} for s in schemas) if s != wanted]
    if others:
        found = others[0]
        missing = sorted(set(wanted) - set(found))
        extra = sorted(set(found) - set(wanted))
        changed = sorted(k for k in set(found) & set(wanted) if found[k] != wanted[k])
        raise ValueError(
            f"schema of {path} differs from the declared one: missing {missing}, "
            f"unexpected {extra}, other types {changed}")
    return df.select(*[f.name for f in schema.fields])


def read_observations(spark: SparkSession, data_dir: str, variable: str) -> DataFrame:
    """The raw long observation table that holds ``variable``."""
    if variable not in VARIABLE_TABLES:
        raise ValueError(f"unknown variable {variable!r}; known: {sorted(VARIABLE_TABLES)}")
    return read_table(spark, data_dir, VARIABLE_TABLES[variable])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header row into ``schema``.

    Columns are bound by header name, not position; times are read as
    ``YYYY-MM-DD HH:MM:SS`` (the export format of ``write_csv``).  A declared
    schema avoids the extra pass over all files that type inference needs.
    """
    text = spark.read.option("header", True).csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast(f.dataType).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return text.select(*cols)


# Member columns of a wide extract: m001 ... m035, m101 ... m105.
WIDE_MEMBER_COLUMN = re.compile(r"^m\d+$")


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide extract delivered as a spreadsheet export: a header row
    ``lat, lon, time, m001, ...`` and one row per cell and day.

    Everything is read as text (no inference pass), then ``lat``, ``lon``
    and the member columns become DOUBLE; a value that is not a number,
    such as an empty field, becomes NULL and ``NaN`` stays NaN.  ``time``
    stays text, because some deliveries hold dates the calendar does not
    have; the jobs parse it leniently.
    """
    text = spark.read.option("header", True).csv(path)
    for needed in ("lat", "lon", "time"):
        if needed not in text.columns:
            raise ValueError(f"wide CSV at {path} lacks column {needed!r}")
    members = [c for c in text.columns if WIDE_MEMBER_COLUMN.match(c)]
    if not members:
        raise ValueError(f"wide CSV at {path} has no member columns (mNNN)")
    return text.select(F.col("lat").try_cast("double").alias("lat"),
                       F.col("lon").try_cast("double").alias("lon"),
                       F.col("time").cast("string").alias("time"),
                       *[F.col(c).try_cast("double").alias(c) for c in members])
