"""Reproducible shuffle of a corpus into shards of equal row counts.

Documents are numbered in order of their id; a keyed permutation of the row
numbers gives each document its shard and its slot there.  Both can be
computed for any row number, and undone, without a table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.llm.permutation import permute, unpermute
from canicula.llm.storage import numbered
from canicula.sources.tables import read_table

SHARDS = 40
SHUFFLE_KEY = 8191


def place_of(row_number: int, rows: int, shards: int = SHARDS, key: int = SHUFFLE_KEY) -> tuple[int, int]:
    """Shard and slot of one row number."""
    return divmod(int(permute([row_number], rows, key)[0]), shards)[::-1]


def row_at(shard: int, slot: int, rows: int, shards: int = SHARDS, key: int = SHUFFLE_KEY) -> int:
    """Row number of the document at a shard and slot."""
    return int(unpermute([slot * shards + shard], rows, key)[0])


def shuffle_into_shards(df: DataFrame, order_by: list[str], shards: int = SHARDS, key: int = SHUFFLE_KEY) -> DataFrame:
    """Add ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most.  Nulls in ``order_by`` come first; rows
    that are equal in it are numbered by a hash of all their values.  Columns named
    ``shard`` or ``slot`` are replaced.  An empty table gives an empty one.
    """
    df = df.drop("shard", "slot")
    # Whole rows travel as one column, so none of theirs can clash with those used here.
    whole = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("whole"))
    hashed = F.xxhash64(*[F.col("whole")[f.name] for f in df.schema if "map<" not in f.dataType.simpleString()])
    rows, total = numbered(whole.withColumn("tie", hashed), [*[f"whole.`{c}`" for c in order_by], "tie"])

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    return rows.withColumn("place", place("row_number")).select(
        "whole.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    A null text has no bytes: its size is the 16 bytes each row adds and its checksum 0.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(documents, ["doc_id", "text_crc32", "size"]) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))
