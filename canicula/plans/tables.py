"""Working with result tables: listing, describing, truncating, dropping,
ad hoc SQL, and the notebook flow (create, run, preview, export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.functions import percentile_label
from canicula.plans.extremes import percentile_run
from canicula.sources.sinks import ResultTable, Workspace, new_run_path, write_csv
from canicula.sources.tables import VARIABLE_TABLES, read_table


def register_inputs(spark: SparkSession, data_dir: str, names=tuple(VARIABLE_TABLES.values())) -> None:
    """Expose input tables as session views under their own names (the
    shared tables every workflow reads)."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of the working database (own) and the session's shared views."""
    rows = []
    for t in spark.catalog.listTables(database):
        own = (t.namespace is not None and database in (t.namespace or [])) or t.database == database
        rows.append((t.name, t.database or "", t.tableType, bool(own and not t.isTemporary)))
    return spark.createDataFrame(rows, "name STRING, database STRING, table_type STRING, is_own BOOLEAN")


def run_sql(spark: SparkSession, data_dir: str, sql: str | None = None) -> DataFrame:
    """Run an ad hoc query over the observation tables (registered as views
    ``tmax_daily`` and ``precip_daily``).  The default query counts days and
    averages values per member for both variables."""
    register_inputs(spark, data_dir)
    text = sql or """
        SELECT 'trefhtmx' AS event_kind, member_id, count(*) AS rows,
               avg(CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END) AS mean_value
        FROM tmax_daily GROUP BY member_id
        UNION ALL
        SELECT 'prect', member_id, count(*),
               avg(CASE WHEN isnan(prect) OR prect >= 1e30 THEN NULL ELSE prect END)
        FROM precip_daily GROUP BY member_id
    """
    return spark.sql(text)


def truncate_and_count(table: ResultTable, spec: dict) -> DataFrame:
    """Empty every partition matching ``spec`` (possibly partial) and return
    the row count of each partition still holding rows."""
    table.truncate(spec)
    return table.partition_counts()


def drop_result_table(table: ResultTable) -> DataFrame:
    """Drop a managed result table and its data; returns the tables left in
    its database."""
    db = table.name.split(".")[0].strip("`")
    table.drop()
    return list_tables(table.spark, db)


def notebook_event_export(spark: SparkSession, data_dir: str, member_id: int = 105, p: float = 0.99,
                          workspace: Workspace | None = None, csv_path: str | None = None) -> DataFrame:
    """Create the result table (with column comments) if absent, run the
    single-member job into its partition, show a 1000-row preview, and
    export the run's rows as a CSV folder with a header."""
    ws = workspace or Workspace.fresh(spark)
    table = ws.table("extreme_events", layout="member").create_if_absent()
    df = percentile_run(spark, data_dir, "trefhtmx", p, members=[member_id])
    table.append(df)
    rows = table.read().where((F.col("member_id") == int(member_id)) & (F.col("event_kind") == "trefhtmx")
                              & (F.col("percentile") == F.lit(percentile_label(p))))
    rows = rows.select("lat", "lon", "time_list", "climate_index", "quant", "frequence",
                       "mean_climate_index", "group_id", "single_event_dur", "total_duration",
                       "percentile", "event_kind", "member_id")
    rows.show(1000, truncate=False)
    write_csv(rows, csv_path or new_run_path(spark, "event-export"))
    return rows
