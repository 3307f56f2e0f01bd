"""Prepare a corpus for training: tell languages, drop near duplicates and leaked
benchmark items, mix the sources, and deal the result into shards."""

from pyspark.sql import DataFrame, SparkSession

from canicula.llm.decontamination import clean_documents
from canicula.llm.languages import recognised_documents
from canicula.llm.mixing import mixed_documents
from canicula.llm.near_duplicates import first_of_each_group
from canicula.llm.sharding import shuffle_into_shards
from canicula.llm.storage import stored
from canicula.sources.tables import read_table


def recognise_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return recognised_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; repeats are rows of their own."""
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and slot in a reproducible shuffle."""
    return shuffle_into_shards(docs, ["doc_id"])


STAGES = [
    ("languages", recognise_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
