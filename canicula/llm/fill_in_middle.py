"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two ranks of its units (a word with the white space before
it, or white space at the end) into prefix, middle and suffix, and written
with marks in one of two orders: prefix, suffix, middle (``psm``) or suffix,
prefix, middle (``spm``).  Some texts stay ``plain``.

The cut ranks count units, but a text is cut at code points.  An indexable skip
list over the units leads from one to the other: each link of an express lane
knows how many units and how many code points it passes over.

Everything depends on the id and a seed alone, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.llm.words import utf8_groups, word_bounds
from canicula.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
REARRANGED_PERCENT = 50
SPM_PERCENT = 80
LANE_STEP = 16

PARTS = "n long, form string, prefix_chars long, middle_chars long, output string"
OUTPUT_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")


class UnitSkipList:
    """Lanes of links over a text's units.

    A link of lane 0 passes one unit; one of each lane above passes
    ``LANE_STEP`` links of the lane below, the last one what is left.
    """

    def __init__(self, code_points: np.ndarray):
        self.lanes = [(np.ones(len(code_points), np.int64), code_points.astype(np.int64))]
        while len(self.lanes[-1][0]) > LANE_STEP:
            units, points = self.lanes[-1]
            heads = np.arange(0, len(units), LANE_STEP)
            self.lanes.append((np.add.reduceat(units, heads), np.add.reduceat(points, heads)))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units: from the top lane down, follow
        links while they do not pass the rank."""
        link = passed = 0
        for units, points in reversed(self.lanes):
            link *= LANE_STEP
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                passed += int(points[link])
                link += 1
        return passed


def unit_sizes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each unit of a group of texts, and each text's first unit (one more entry at the end)."""
    _, ends, first = word_bounds(data, offsets)
    last = np.where(np.diff(first) > 0, np.append(ends, 0)[first[1:] - 1], offsets[:-1])
    trailing = np.flatnonzero(last < offsets[1:])
    ends = np.insert(ends, first[1:][trailing], offsets[1:][trailing])
    extra = np.zeros(len(offsets), np.int64)
    extra[trailing + 1] = 1
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return np.diff(points[ends], prepend=0), first + np.cumsum(extra)


def _rearrange(text: pd.Series, one: pd.Series, two: pd.Series, form: pd.Series) -> pd.DataFrame:
    texts = text.fillna("")
    counts, prefixes, middles, outputs = [], [], [], []
    for start, data, offsets in utf8_groups(pa.array(texts, pa.large_string())):
        sizes, first = unit_sizes(data, offsets)
        for k in range(len(offsets) - 1):
            whole, n = texts.iat[start + k], int(first[k + 1] - first[k])
            counts.append(n)
            if form.iat[start + k] == "plain":
                prefixes.append(None), middles.append(None), outputs.append(whole)
                continue
            units = UnitSkipList(sizes[first[k]:first[k + 1]])
            low, high = sorted(units.code_points_before(int(h.iat[start + k]) % (n + 1)) for h in (one, two))
            prefix, middle, suffix = whole[:low], whole[low:high], whole[high:]
            prefixes.append(low), middles.append(high - low)
            outputs.append(f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}" if form.iat[start + k] == "psm"
                           else f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
    return pd.DataFrame({"n": pd.array(counts, "Int64"), "form": form.to_numpy(), "prefix_chars": pd.array(prefixes, "Int64"),
                         "middle_chars": pd.array(middles, "Int64"), "output": pd.array(outputs, dtype=object)})


def fill_in_middle(documents: DataFrame, seed: int = SEED, rearranged_percent: int = REARRANGED_PERCENT,
                   spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Add each text's form and rearranged ``output`` to the documents.

    * ``n``: units of the text; ``prefix_chars``, ``middle_chars``: code points
      of these parts, null for a plain text.
    * A null text counts as an empty one.  An empty text and one that already
      holds a mark stay plain, so the text can always be rebuilt.
    * A null id draws like an empty one; rows that share an id draw alike.
    * Columns of the input with these names, in any case, are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (draw[2] % 100 >= rearranged_percent), "plain") \
        .when(draw[3] % 100 < spm_percent, "spm").otherwise("psm")
    parts = F.pandas_udf(_rearrange, PARTS)(F.col("text"), draw[0], draw[1], form)
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in OUTPUT_COLUMNS]
    return documents.select(*kept, parts.alias("_parts")).select(*kept, *[F.col(f"_parts.{c}").alias(c) for c in OUTPUT_COLUMNS])


def restored_text(output: Column, form: Column) -> Column:
    """The text as it was, from a rearranged one and its form.  No part holds a
    mark, so the marks are where the parts meet."""
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .otherwise(F.concat(part[2], part[3], part[1]))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and part sizes of every document, with digests of its rearranged text
    and of the text rebuilt from that."""
    output, form = F.col("output"), F.col("form")
    return fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored_text(output, form), 256).alias("restored_sha256"))
