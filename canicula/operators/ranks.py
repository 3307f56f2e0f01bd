"""Exact percentiles of pools that are too large for one task.

Spark's exact percentile gathers a group's values in one place.  Here the
values stay where they are, and only counts move: a histogram of the range that
holds a wanted rank tells which of its bins the rank falls into, and that bin
is the next, narrower range.  A few rounds end at a single value, whatever the
number of rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def values_at_ranks(pools: DataFrame, group: str, ranks: Mapping[object, Sequence[int]], bins: int = BINS) -> dict[tuple, float]:
    """The values at the given ranks (0 for the smallest) of each group's ``value``.

    ``pools`` is read once a round, so it should be stored.  A round brings at
    most ``bins`` rows for each wanted rank to the driver.
    """
    found: dict[tuple, float] = {}
    # Ranges still open: group, lowest and highest value -> ranks counted from the range's first value.
    open_: dict[tuple, dict[int, int]] = {}
    ends = {r[0]: (r[1], r[2]) for r in pools.groupBy(group).agg(F.min("value"), F.max("value")).collect()}
    for name, wanted in ranks.items():
        open_[(name, *ends[name])] = {r: r for r in wanted}
    while open_:
        ranges = list(open_)
        v = F.col("value")
        # Rounding may place a value one bin off, but never past a smaller one, so bins stay in order.
        places = F.array(*[F.when((F.col(group) == name) & (v >= low) & (v <= high), F.struct(
            F.lit(n).alias("range"), F.least(F.floor((v - low) / max(high - low, 5e-324) * bins), F.lit(bins - 1)).alias("bin")))
            for n, (name, low, high) in enumerate(ranges)])
        counts = pools.select("value", F.inline(F.array_compact(places))).groupBy("range", "bin").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
        per_range = defaultdict(list)
        for c in counts:
            per_range[c["range"]].append(c)
        following: dict[tuple, dict[int, int]] = {}
        for n, key in enumerate(ranges):
            before, filled = 0, sorted(per_range[n], key=lambda c: c["bin"])
            for c in filled:
                for rank, place in open_[key].items():
                    if before <= place < before + c["n"]:
                        if c["low"] == c["high"]:
                            found[key[0], rank] = c["low"]
                        elif place == before or place == before + c["n"] - 1:
                            found[key[0], rank] = c["low"] if place == before else c["high"]
                        else:
                            following.setdefault((key[0], c["low"], c["high"]), {})[rank] = place - before
                before += c["n"]
        open_ = following
    return found


def pool_percentiles(pools: DataFrame, group: str, probabilities: Sequence[float]) -> list[tuple[object, float, int, float]]:
    """``(group, p, n, quant)``: each group's exact percentiles, interpolated
    linearly at position ``(n - 1) p``.  ``value`` holds no nulls."""
    sizes = {r[0]: r[1] for r in pools.groupBy(group).count().collect()}
    places = {(name, p): (n - 1) * float(p) for name, n in sizes.items() for p in probabilities}
    ranks = {name: sorted({r for (g, _), at in places.items() if g == name for r in (math.floor(at), math.ceil(at))}) for name in sizes}
    values = values_at_ranks(pools, group, ranks)
    return [(name, float(p), sizes[name], values[name, math.floor(at)] + (at - math.floor(at)) * (values[name, math.ceil(at)] - values[name, math.floor(at)]))
            for (name, p), at in places.items()]
