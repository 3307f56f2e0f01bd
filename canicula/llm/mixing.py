"""Mix the sources of a corpus so that each contributes its target share.

Each source's documents are packed end to end into blocks of a fixed number of
words.  Every output shard draws how many blocks it takes from each source; the
slots count through a pseudorandom permutation of the source's block numbers,
so a source is used evenly: no block is taken again before all others were.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.llm.permutation import permute_each
from canicula.llm.storage import stored
from canicula.operators.ordinals import exclusive_running_total
from canicula.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
OUTPUT_SHARDS = 64
SEED = 20240607
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2


def share_targets(sizes: list[int], weights: list[float], total: float, most_repeats: float = MOST_REPEATS) -> list[float]:
    """Share ``total`` words by weight; a source that would exceed
    ``most_repeats`` times its size gets that much, and the excess is shared
    among the others by weight until none is above."""
    caps = np.asarray(sizes, dtype=float) * most_repeats
    weights = np.asarray(weights, dtype=float)
    targets, open_ = np.zeros(len(caps)), np.ones(len(caps), dtype=bool)
    left = min(float(total), caps.sum())
    while open_.any():
        share = left * weights * open_ / weights[open_].sum()
        over = open_ & (share >= caps)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        open_ &= ~over
    return targets.tolist()


def draw_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks each output shard takes from each source (shards x sources).

    Every shard's counts are a multinomial draw; each source's column is then
    scaled so that it adds up to exactly the source's slots.
    """
    slots = np.asarray(slots, dtype=np.int64)
    if not slots.sum():
        return np.zeros((shards, len(slots)), np.int64)
    drawn = np.random.default_rng(seed).multinomial(max(1, slots.sum() // shards), slots / slots.sum(), size=shards)
    reached = np.cumsum(drawn, axis=0, dtype=float)
    reached = np.where(reached[-1] > 0, reached / np.maximum(reached[-1], 1), (np.arange(shards)[:, None] + 1) / shards)
    return np.diff(np.rint(reached * slots).astype(np.int64), axis=0, prepend=0)


def source_targets(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Size and target of each source, numbered by code point with null last.

    The sources are settings of the mix: one row for each is held by the driver.
    """
    rows = documents.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = share_targets([r.size for r in rows], [weights[k % len(weights)] for k in range(len(rows))],
                            total_share * sum(r.size for r in rows))
    return documents.sparkSession.createDataFrame(
        [(k, r.source, r.size, t) for k, (r, t) in enumerate(zip(rows, targets))],
        "source_number int, source string, source_size long, target double")


def measured(documents: DataFrame) -> DataFrame:
    """Document id, source and size in words; a null text has none."""
    return documents.select("doc_id", F.col("source").cast("string").alias("source"),
                            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_sources(documents: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
                shards: int = OUTPUT_SHARDS, seed: int = SEED, keys: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``documents`` (doc_id, source, size) with these ``targets``.

    ``keys`` are the columns that name and order the documents of a source.

    Returns the documents with their place in the source, and the mix: one row
    for each stretch of a document in a taken block, with output ``shard``,
    ``slot``, ``round`` (0 when the block is taken first, 1 the second time),
    the document, its ``first_word`` and the number of ``words``.
    """
    spark = documents.sparkSession
    sized = documents.join(F.broadcast(targets), documents["source"].eqNullSafe(targets["source"])) \
        .select(*keys, "size", "source_number", "source_size", "target")
    placed = exclusive_running_total(sized, "size", [*keys, "size"], ["source_number"], "start")
    pieces = placed.where("size > 0").select(
        "source_number", *keys, "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words),
                             F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    begins = F.greatest(F.col("start"), F.col("block") * block_words)
    ends = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("source_number", "block", *keys, "start",
                           (begins - F.col("start")).alias("first_word"), (ends - begins).alias("words"))

    known = targets.orderBy("source_number").collect()
    blocks = [-(-r.source_size // block_words) for r in known]
    slots = [min(MOST_REPEATS * b, round(r.target * b / r.source_size)) if b else 0 for r, b in zip(known, blocks)]
    counts = draw_counts(slots, shards, seed)
    first, place = np.cumsum(counts, axis=0) - counts, np.cumsum(counts, axis=1) - counts
    draws = spark.createDataFrame(
        [(s, k, int(blocks[k]), int(first[s, k]), int(counts[s, k]), int(place[s, k]), int(counts[s].sum()))
         for s in range(shards) for k in range(len(known)) if counts[s, k]],
        "shard int, source_number int, blocks long, first long, taken long, place long, shard_slots long")

    @F.pandas_udf("long")
    def shuffled(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute_each(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    taken = draws.repartition("shard").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1)).alias("nth"))
    number = F.col("first") + F.col("nth")
    taken = taken.select(
        "shard", "source_number", F.floor(number / F.col("blocks")).cast("int").alias("round"),
        shuffled(number % F.col("blocks"), "blocks", F.col("source_number") + seed).alias("block"),
        shuffled(F.col("place") + F.col("nth"), "shard_slots", F.col("shard") + 2 * seed).alias("slot"))
    # The slots grow with the corpus though the draws they come from do not, so neither side may be broadcast.
    return placed, taken.hint("merge").join(pieces, ["source_number", "block"])


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its source's size and target and how many of its
    words the mix takes, repeats counted."""
    documents = measured(read_table(spark, data_dir, "documents"))
    placed, mix = mix_sources(documents, source_targets(documents))
    keys = ["source_number", "start", "doc_id"]
    taken = mix.groupBy(*keys).agg(F.sum("words").alias("taken"))
    used = placed.where("size > 0").join(taken, keys, "left").unionByName(
        placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    return used.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents with the same columns: one row for each document and
    round in which any of its blocks is taken, holding the taken words.

    A text taken whole is unchanged; otherwise its taken stretches are joined
    by a space.  ``n_chars``, where present, is counted anew.  Documents without
    words, and those of which no block is drawn, are not part of the mix.  Rows
    without an id, or that share one, are documents of their own.
    """
    # Whole documents travel as one column, so none of theirs can clash with those used here.
    # Stored, as the row numbers may come out differently when they are computed again.
    rows = stored(documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.monotonically_increasing_id().alias("row"),
                                   F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "rows")
    sizes = rows.select("document.doc_id", "row", F.col("document.source").cast("string").alias("source"), "size")
    _, mix = mix_sources(sizes, source_targets(sizes), keys=("doc_id", "row"))
    stretches = mix.groupBy("row", "round").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("stretches"), F.sum("words").alias("taken"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        out = []
        for text, parts in zip(texts, ranges):
            words = text.encode().split()
            out.append(b" ".join(b" ".join(words[p["first_word"]:p["first_word"] + p["words"]]) for p in parts).decode())
        return pd.Series(out)

    joined = rows.join(stretches, "row")
    whole = joined.where("taken = size").select("document.*")
    part = joined.where("taken <> size").withColumn("text", cut("document.text", "stretches"))
    anew = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        anew["n_chars"] = F.length("text").cast(documents.schema["n_chars"].dataType)
    return whole.unionByName(part.select(*[anew.get(c, F.col("document")[c]).alias(c) for c in documents.columns]))
