"""Result tables: creation with comments, partitioned appends, overwrites,
truncation, description and removal.

Result tables are managed Parquet tables of the session catalog, partitioned
by the labels of a run.  Three layouts exist:

* ``member``:   partitions (percentile INT, event_kind, member_id), one
  partition per single-member run;
* ``ensemble``: member_id is a data column, partitions (percentile, event_kind);
* ``period``:   baseline comparisons, partitions (percentile_period,
  event_kind), with member_id and the probability as data columns.

Writes bind columns by name, never by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.session import output_root

# Column name, SQL type and comment of the event-day core, in table order.
CORE_COLUMNS = [
    ("lat", "DOUBLE", "cell centre latitude, degrees"),
    ("lon", "DOUBLE", "cell centre longitude, degrees"),
    ("time_list", "TIMESTAMP_NTZ", "time of the event day as observed"),
    ("climate_index", "DOUBLE", "value of the variable on the event day"),
    ("quant", "DOUBLE", "threshold the day was compared against"),
    ("frequence", "INT", "number of events of the series"),
    ("mean_climate_index", "DOUBLE", "mean value over all event days of the series"),
    ("group_id", "BIGINT", "rank of the run among all hot runs of the job"),
    ("single_event_dur", "INT", "length of this event in days"),
    ("total_duration", "INT", "event days of the series"),
]

LAYOUTS = {
    "member": {
        "data": [],
        "partitions": [("percentile", "INT", "probability x 100"),
                       ("event_kind", "STRING", "variable name"),
                       ("member_id", "INT", "ensemble member")],
    },
    "ensemble": {
        "data": [("member_id", "INT", "ensemble member")],
        "partitions": [("percentile", "INT", "probability x 100"),
                       ("event_kind", "STRING", "variable name")],
    },
    "period": {
        "data": [("member_id", "INT", "ensemble member, NULL unless positive")],
        "extra": [("percentile", "DOUBLE", "probability of the baseline threshold")],
        "partitions": [("percentile_period", "STRING", "period the thresholds come from"),
                       ("event_kind", "STRING", "variable name")],
    },
}


def table_columns(layout: str) -> list[tuple[str, str, str]]:
    spec = LAYOUTS[layout]
    return [*spec["data"], *CORE_COLUMNS, *spec.get("extra", []), *spec["partitions"]]


def partition_columns(layout: str) -> list[str]:
    return [c for c, _, _ in LAYOUTS[layout]["partitions"]]


def sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v)


def partition_spec(values: Mapping[str, object]) -> str:
    """Partition values as SQL writes them: ``percentile = 98, event_kind = 'trefhtmx'``."""
    return ", ".join(f"{k} = {sql_literal(v)}" for k, v in values.items())


@dataclass
class Workspace:
    """A database that holds the result tables of one workflow."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "canicula") -> "Workspace":
        """A new, empty database under the output root (one per run)."""
        tag = uuid.uuid4().hex[:12]
        name = f"{prefix}_{tag}"
        location = f"{output_root(spark)}/{name}.db"
        return cls.open(spark, name, location)

    @classmethod
    def open(cls, spark: SparkSession, database: str, location: str | None = None) -> "Workspace":
        loc = f" LOCATION {sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
        if location is None:
            location = spark.sql(f"DESCRIBE DATABASE `{database}`") \
                .where("info_name = 'Location'").first()["info_value"]
        return cls(spark, database, location)

    def table(self, name: str, layout: str = "member") -> "ResultTable":
        return ResultTable(self.spark, f"`{self.database}`.`{name}`", layout)


@dataclass
class ResultTable:
    spark: SparkSession
    name: str
    layout: str = "member"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name.replace("`", ""))

    def create_if_absent(self, comment: str = "extreme-event days with their series metrics") -> "ResultTable":
        cols = ",\n  ".join(f"`{c}` {t} COMMENT {sql_literal(m)}" for c, t, m in table_columns(self.layout))
        parts = ", ".join(partition_columns(self.layout))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (\n  {cols}\n) USING parquet "
            f"PARTITIONED BY ({parts}) COMMENT {sql_literal(comment)}")
        return self

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Columns in table order and type, clustered by partition values and
        sorted by member, cell and time, so that a lookup can skip row groups."""
        cols = table_columns(self.layout)
        aligned = df.select(*[F.col(c).cast(t.lower()).alias(c) for c, t, _ in cols])
        parts = partition_columns(self.layout)
        order = [c for c in ("member_id", "lat", "lon", "time_list") if c not in parts]
        return clustered(aligned, parts).sortWithinPartitions(*parts, *order)

    def append(self, df: DataFrame) -> None:
        """Append rows; a rerun appends again (rows double), like the
        warehouse insert it mirrors."""
        self.create_if_absent()
        self._aligned(df).write.insertInto(self.name, overwrite=False)

    def truncate(self, spec: Mapping[str, object] | None = None) -> None:
        """Empty the whole table, or every partition matching a possibly
        partial specification such as ``{"percentile": 98, "event_kind": "trefhtmx"}``."""
        if not spec:
            self.spark.sql(f"TRUNCATE TABLE {self.name}")
            return
        self.spark.sql(f"TRUNCATE TABLE {self.name} PARTITION ({partition_spec(spec)})")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def refresh(self) -> None:
        """Forget cached file listings."""
        self.spark.sql(f"REFRESH TABLE {self.name}")

    def location(self) -> str:
        """The folder that holds the table's files."""
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}") \
            .where("col_name = 'Location'").first()["data_type"].rstrip("/")

    def partition_counts(self) -> DataFrame:
        parts = partition_columns(self.layout)
        return self.read().groupBy(*parts).agg(F.count(F.lit(1)).alias("rows"))

    def describe(self) -> DataFrame:
        """One row per column in table order: position, name, type, whether it
        is a partition column, comment, and the table's rows and bytes."""
        spark = self.spark
        plain = self.name.replace("`", "")
        spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS")
        stats = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}") \
            .where("col_name = 'Statistics'").first()
        size = None
        if stats is not None:
            text = stats["data_type"]
            size = int(text.split(" bytes")[0].replace(",", "").strip())
        rows = spark.table(self.name).count()
        cols = spark.catalog.listColumns(plain)
        data = [(i + 1, c.name, c.dataType, bool(c.isPartition), c.description, rows, size)
                for i, c in enumerate(cols)]
        return spark.createDataFrame(
            data, "position INT, col_name STRING, data_type STRING, is_partition BOOLEAN, "
                  "comment STRING, table_rows BIGINT, table_bytes BIGINT")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


@contextmanager
def replacing_partitions(spark: SparkSession) -> Iterator[None]:
    """While open, an overwrite replaces only the partitions it writes; the
    session's own setting comes back afterwards."""
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_csv(df: DataFrame, path: str) -> None:
    """Export rows as a CSV folder with a header; times as ``YYYY-MM-DD HH:MM:SS``."""
    df.write.mode("errorifexists").option("header", True) \
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss") \
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path)


def new_run_path(spark: SparkSession, what: str) -> str:
    """A fresh folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{what}-{uuid.uuid4().hex[:12]}"


def clustered(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Rows gathered by the values of ``partitions`` before a partitioned write.

    Without it every task opens a file in every partition it holds rows of
    (tasks x partitions small files).  The rebalance hint lets adaptive
    execution gather each partition's rows in few tasks while splitting a
    partition that holds a large share of the rows, so neither tiny files nor
    one overloaded writer task result.
    """
    return df.hint("rebalance", *partitions)


def write_partitioned(df: DataFrame, path: str, partitions: Sequence[str], mode: str = "append") -> None:
    """Write Parquet partitioned by ``partitions``, clustered first."""
    clustered(df, partitions).write.mode(mode).partitionBy(*partitions).parquet(path)
