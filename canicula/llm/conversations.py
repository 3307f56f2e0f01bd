"""Format chat threads as training text.

Messages form reply trees.  Repeated self-joins that double the distance each
time give every message its ancestors, so a tree of depth n takes log2(n)
joins.  Branches are ranked by the mean score of their messages, and each
chosen path from root to leaf becomes one conversation.

A turn is written as ``### role: text</turn>`` and a line feed.  Backslash,
``#``, ``<`` and ``:`` inside roles and texts carry a backslash in front, so a
text can say anything without being taken for a marker, and reads back unchanged.
The output has one row for each turn, so a long thread is never held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicula.llm.storage import stored

# Possessive, so that a long role takes no deep recursion.
TURN = r"(?s)^### ((?:[^\\:]++|\\.)*+): (.*)</turn>\n$"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def ancestor_tables(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, 2 ...: each message's ancestor 2**k replies above, if it
    has one, with the score and count of the messages from it up to, not
    including, that ancestor.  Needs ``tree_id, node_id, parent_id, score``."""
    nodes = messages.select("tree_id", "node_id", "parent_id", "score")
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    tables = [stored(nodes.join(known, ["tree_id", "parent_id"]).select(
        "tree_id", "node_id", F.col("parent_id").alias("above"), "score"), "replies")]
    largest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while not tables[-1].isEmpty() and 2 ** len(tables) < largest:
        lower = tables[-1]
        upper = lower.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("further"), F.col("score").alias("more"))
        tables.append(stored(lower.join(upper, ["tree_id", "above"]).select(
            "tree_id", "node_id", F.col("further").alias("above"), (F.col("score") + F.col("more")).alias("score")), "replies"))
    return tables


def ranked_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The messages on each tree's best paths: ``tree_id, leaf_id, branch_rank,
    node_id, turn`` with turns counted from the root, 0.

    Messages whose ``tree_id`` is null are left out.  A message whose parent is null or unknown is a root.  Equal scores go to the
    smaller leaf.  Messages that reply to each other in a ring have no root and are left out.
    """
    tables = ancestor_tables(messages)
    nodes = messages.select("tree_id", "node_id", F.col("score").alias("own"))
    walk = nodes.join(tables[0].select("tree_id", F.col("above").alias("node_id")).distinct(), ["tree_id", "node_id"], "left_anti") \
        .select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("height"), F.lit(0.0).alias("below"))
    top = walk
    for k in reversed(range(len(tables))):
        step = tables[k].withColumnRenamed("score", "climbed")
        top = top.join(step, ["tree_id", "node_id"], "left").select(
            "tree_id", "leaf_id", F.coalesce("above", "node_id").alias("node_id"),
            (F.col("height") + F.when(F.col("above").isNull(), 0).otherwise(2 ** k)).alias("height"),
            (F.col("below") + F.coalesce("climbed", F.lit(0.0))).alias("below"))
    best = Window.partitionBy("tree_id").orderBy(F.desc((F.col("below") + F.col("own")) / (F.col("height") + 1)), "leaf_id")
    chosen = stored(top.join(nodes, ["tree_id", "node_id"]).withColumn("branch_rank", F.row_number().over(best))
                    .where(F.col("branch_rank") <= paths_per_tree)
                    .select("tree_id", "leaf_id", "branch_rank", F.col("height").alias("length")), "branches")
    path = chosen.withColumn("node_id", F.col("leaf_id")).withColumn("turn", F.col("length"))
    for k in reversed(range(len(tables))):
        above = path.join(tables[k].select("tree_id", "node_id", "above"), ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", "branch_rank", "length", F.col("above").alias("node_id"), (F.col("turn") - 2 ** k).alias("turn"))
        path = stored(path.unionByName(above), "path")
    return path.drop("length")


def format_threads(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Write each tree's best paths as training text, one row for each turn.

    ``messages`` has ``tree_id, node_id, parent_id, role, text, score``; a null
    role or text counts as empty.  The parts of one ``(tree_id, leaf_id)`` in
    order of ``turn`` are the conversation; messages without a ``tree_id`` are one
    tree.  ``loss_start`` and ``loss_chars``
    mark the characters of a part that a model learns from: what the assistant
    says, without markers; other turns have none.
    """
    # Joins drop null keys; a struct that holds a null is none.
    messages = messages.withColumn("tree_id", F.struct(F.col("tree_id").alias("id")))
    said = messages.select("tree_id", "node_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit("### "), escaped(F.col("role")), F.lit(": "))
    body, learned = escaped(F.col("text")), F.col("role") == LEARNED_ROLE
    return ranked_paths(messages, paths_per_tree).join(said, ["tree_id", "node_id"]).select(
        F.col("tree_id.id").alias("tree_id"), "leaf_id", "branch_rank", "turn", F.concat(head, body, F.lit("</turn>\n")).alias("formatted"),
        F.when(learned, F.length(head) + 1).alias("loss_start"), F.when(learned, F.length(body)).alias("loss_chars"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Roles, texts and learned texts as they were, from formatted parts."""
    return formatted.withColumns({
        "role": unescaped(F.regexp_extract("formatted", TURN, 1)), "text": unescaped(F.regexp_extract("formatted", TURN, 2)),
        "learned": unescaped(F.substring("formatted", F.col("loss_start"), F.col("loss_chars")))})


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: every row
    answers the one before it.  Null turns come last; rows of one turn are
    ordered by role and text, so repeated rows are turns of their own."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node_id"))
    return stored(numbered.select(F.col("conv_id").alias("tree_id"), "node_id", (F.col("node_id") - 1).alias("parent_id"),
                                  "role", "text", F.lit(1.0).alias("score")), "messages")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest parts that come conversation by conversation and in order of turns."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conversation, counts, said, learned = None, [0, 0, 0], sha256(), sha256()

    def row() -> pa.RecordBatch:
        values = [conversation, counts[0], said.hexdigest(), counts[1], learned.hexdigest(), counts[2]]
        return pa.RecordBatch.from_arrays([pa.array([values[0]], pa.int64()), *[pa.array([v]) for v in values[1:]]], names=names)

    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if part["tree_id"] != conversation:
                if counts[0]:
                    done.append(row())
                conversation, counts, said, learned = part["tree_id"], [0, 0, 0], sha256(), sha256()
            said.update(f"{part['role']}\n{part['text']}\n".encode())
            learned.update((part["learned"] or "").encode())
            counts = [counts[0] + 1, counts[1] + len(part["learned"] or ""), counts[2] + part["chars"]]
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if counts[0]:
        yield row()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, write them, and describe each from the written
    parts: turns, digest of roles and texts, and what the loss mask covers."""
    written = stored(format_threads(as_reply_chains(conversations)), "threads")
    return read_turns(written).select("tree_id", "turn", "role", "text", "learned", F.length("formatted").alias("chars")) \
        .repartition("tree_id").sortWithinPartitions("tree_id", "turn").mapInArrow(
            _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
