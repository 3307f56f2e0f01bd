"""Rewriting a result table in place, so that a stop at any moment loses no row.

Repeated runs append the same event days again, in many small files.  The
rewrite keeps each event day once and sorts every partition by cell and time,
so that looking up a cell reads few row groups.

The new copy is written to a folder of its own inside the table's folder.
Only when it is complete does the catalog switch to it, partition by partition;
each switch is one catalog operation.  A reader, and a job that stops in
between, sees every partition either as it was or rewritten, and both hold the
same event days.  Running the rewrite again finishes the rest.

The replaced files stay in the table's folder until the table is dropped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicula.sources.sinks import ResultTable, partition_columns, partition_spec, sql_literal, table_columns

ORDER = ("lat", "lon", "time_list")


class TableChanged(RuntimeError):
    """Rows were added or removed while the table was being rewritten."""


@dataclass(frozen=True)
class Rewrite:
    """A complete new copy of a table, not yet in use."""

    table: ResultTable
    path: str
    replaces: frozenset[str]


def each_event_day_once(days: DataFrame, layout: str) -> DataFrame:
    """One row per partition, member, cell and time, in stored order.

    Of rows that share these but differ in other columns the smallest stays.
    The range partitioning gives every task one stretch of cells; grouping
    and sorting follow it, so rows move once.
    """
    parts = partition_columns(layout)
    cells = [*parts, *(["member_id"] if "member_id" not in parts else []), *ORDER[:2]]
    key = [*cells, ORDER[2]]
    rest = [c for c in days.columns if c not in key]
    return days.repartitionByRange(*cells) \
        .groupBy(*key).agg(F.min(F.struct(*rest)).alias("_r")) \
        .select(*key, "_r.*").select(*days.columns).sortWithinPartitions(*parts, *ORDER)


def rewrite(table: ResultTable) -> Rewrite:
    """Write the new copy; the table itself stays as it is."""
    table.refresh()
    current = table.read()
    replaces = frozenset(current.inputFiles())
    path = f"{table.location()}/_rewritten-{uuid.uuid4().hex[:12]}"
    columns = [c for c, _, _ in table_columns(table.layout)]
    each_event_day_once(current.select(*columns), table.layout) \
        .write.partitionBy(*partition_columns(table.layout)).parquet(path)
    return Rewrite(table, path, replaces)


def switch_to(new: Rewrite) -> None:
    """Let the catalog read the new copy, one partition after another.

    Raises ``TableChanged`` and switches nothing if the table's files are no
    longer those that were copied; appends have to wait until this returns.
    """
    table = new.table
    table.refresh()
    if frozenset(table.read().inputFiles()) != new.replaces:
        raise TableChanged(f"{table.name} changed while it was rewritten; run the rewrite again")
    parts = partition_columns(table.layout)
    # One row per partition of the table: control data, not event days.
    for row in table.spark.read.parquet(new.path).select(*parts, F.input_file_name().alias("_f")) \
            .groupBy(*parts).agg(F.min("_f").alias("_f")).orderBy(*parts).collect():
        folder = unquote(row["_f"]).rsplit("/", 1)[0]
        table.spark.sql(f"ALTER TABLE {table.name} PARTITION ({partition_spec({p: row[p] for p in parts})}) "
                        f"SET LOCATION {sql_literal(folder)}")
    table.refresh()


def compact(table: ResultTable) -> DataFrame:
    """Rewrite the table and return it: each event day once, every file sorted by cell and time."""
    if not table.read().isEmpty():
        switch_to(rewrite(table))
    return table.read()
