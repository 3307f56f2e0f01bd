"""Remove passages of 35 words or more that stand anywhere else in the corpus.

Equal passages are brought together by anchors: of the eight-word sequences in
each window of 35 words, the one with the smallest hash.  Neighbouring windows
with one anchor form a segment.  Segments whose anchor occurs once cannot repeat;
the others go to a shard by their anchor, where an FM-index over the shard's
segments tells which of their windows start in two or more places.

Equal segments are indexed once, with their number, so the inside of a passage that
a third of all documents share costs a shard no more than one in a few.  At its edges
segments hold each document's own words and all differ.  Where an anchor has many
distinct segments, they are cut into single windows, which go to shards by their words:
equal windows still meet, and no shard gets all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.llm.fm_index import FmIndex
from canicula.llm.storage import stored
from canicula.llm.words import Words, find_words, mix, utf8_groups, window_hashes, window_starts
from canicula.sources.tables import read_table

WINDOW = 35
ANCHOR_WORDS = 8
SEGMENT_WINDOWS = 32
#: Anchors are counted in this many slots.  More slots let fewer single anchors through; results are the same.
SLOT_BITS = 27
SLOT_BUCKETS = 64
SHARD_WORDS = 1_000_000
#: Anchors with more distinct segments than this have them cut into single windows.
ANCHOR_SEGMENTS = 4_000

_SEGMENTS = pa.schema([("doc", pa.int64()), ("version", pa.int32()), ("first_window", pa.int32()), ("segment", pa.int64()),
                       ("shard", pa.int32()), ("segments", pa.binary()), ("sizes", pa.binary()), ("weights", pa.binary()), ("codes", pa.binary())])
_SEGMENTS_DDL = "doc long, version int, first_window int, segment long, shard int, segments binary, sizes binary, weights binary, codes binary"


def _anchored(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a group of documents: first window, number of windows, anchor, whether
    the anchor stands in it twice, as it does where a text repeats itself at once, and a
    number that equal segments share."""
    at, owner = window_starts(words.first, WINDOW)
    if not len(at):
        return at, at, np.zeros(0, np.uint64), np.zeros(0, dtype=bool), np.zeros(0, np.uint64)
    grams = window_hashes(words.hashes, ANCHOR_WORDS)
    least, reach, wanted = grams, 1, WINDOW - ANCHOR_WORDS + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = least[at]
    head = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))
    run = np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))
    first = np.flatnonzero((np.arange(len(at)) - run) % SEGMENT_WINDOWS == 0)
    count = np.diff(np.append(first, len(at)))
    span = count + wanted - 1
    segment = np.repeat(np.arange(len(first)), span)
    inside = np.arange(span.sum()) - np.repeat(np.cumsum(span) - span, span)
    twice = np.bincount(segment, grams[at[first][segment] + inside] == anchor[first][segment], minlength=len(first)) > 1
    total = np.append(np.uint64(0), np.cumsum(grams, dtype=np.uint64))
    return at[first], count, anchor[first], twice, mix(total[at[first] + span] - total[at[first]]) ^ anchor[first]


def _slots(anchor: np.ndarray) -> np.ndarray:
    return (mix(anchor) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of a batch's anchors by bucket, once for each distinct segment; one that occurs more than once is passed on twice at least."""
    width = SLOT_BITS - SLOT_BUCKETS.bit_length() + 1
    for batch in batches:
        slots, again, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for _, data, offsets in utf8_groups(batch.column("text")):
            _, _, anchor, twice, name = _anchored(find_words(data, offsets))
            slots.append(_slots(anchor))
            again.append(_slots(anchor[twice]))
            names.append(name)
        slots = np.concatenate(slots)
        distinct = slots[np.unique(np.concatenate(names), return_index=True)[1]]
        slot, count = np.unique(np.concatenate([slots, *again]), return_counts=True)
        known, segments = np.unique(distinct, return_counts=True)
        slot = np.sort(np.append(distinct, np.setdiff1d(slot[count > 1], known[segments > 1])))
        cuts = np.searchsorted(slot, np.arange(SLOT_BUCKETS + 1) << width)
        parts = [(slot[a:b] & ((1 << width) - 1)).astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOT_BUCKETS, dtype=np.int32)), pa.array(parts, pa.binary())], names=["bucket", "slots"])


def _repeated_slots(table: pa.Table, most: int) -> pa.Table:
    """Flags of a bucket's slots that occur more than once, those with more than ``most`` segments, and how many segments both have."""
    seen = np.zeros(1 << (SLOT_BITS - SLOT_BUCKETS.bit_length() + 1), np.int32)
    for part in table.column("slots").to_pylist():
        slot, count = np.unique(np.frombuffer(part, np.uint32), return_counts=True)
        seen[slot] += count.astype(np.int32)
    crowded = np.flatnonzero(seen > most)
    return pa.table({"bucket": table.column("bucket").slice(0, 1), "flags": pa.array([np.packbits(seen > 1).tobytes()], pa.binary()),
                     "segments": pa.array([int(seen[seen > 1].sum())], pa.int64()),
                     "crowded": pa.array([crowded.astype(np.uint32).tobytes()], pa.binary()), "cut": pa.array([int(seen[crowded].sum())], pa.int64())})


def _cut_segments(batches: Iterator[pa.RecordBatch], flags: np.ndarray, crowded: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """Segments whose anchor may repeat: where each stands, and for each shard what the batch's distinct ones hold.
    Those with an anchor in one of the ``crowded`` slots (in ascending order) become single windows."""
    for batch in batches:
        ids, versions, codes = batch.column("doc").to_numpy(), batch.column("version").to_numpy(), []
        where: list[np.ndarray] = []
        for row, data, offsets in utf8_groups(batch.column("text")):
            words = find_words(data, offsets)
            start, count, anchor, _, _ = _anchored(words)
            slot = _slots(anchor)
            may = (flags[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
            start, count, anchor, slot = start[may], count[may], anchor[may], slot[may]
            if not len(start):
                continue
            single = np.searchsorted(crowded, slot, side="right") > np.searchsorted(crowded, slot)
            parts = np.where(single, count, 1)
            start = np.repeat(start, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            size, anchor, single = np.repeat(np.where(single, 1, count), parts) + WINDOW - 1, np.repeat(anchor, parts), np.repeat(single, parts)
            before = np.cumsum(size) - size
            place = np.arange(size.sum()) - np.repeat(before, size)
            held = words.hashes[np.repeat(start, size) + place]
            name = mix(np.add.reduceat(mix(held + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), before) + size.astype(np.uint64))
            doc = np.searchsorted(words.first, start, side="right") - 1
            where.append(np.stack([ids[row + doc], versions[row + doc], start - words.first[doc], name.view(np.int64),
                                   (mix(np.where(single, name, anchor)) % np.uint64(shards)).astype(np.int64), size]))
            codes.append((held >> np.uint64(32)).astype(np.uint32))
        if not where:
            continue
        doc, version, first, name, shard, size = np.concatenate(where, axis=1)
        codes = np.concatenate(codes)
        none = lambda kind: pa.nulls(len(doc), kind)
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(version.astype(np.int32)), pa.array(first.astype(np.int32)), pa.array(name),
                                          none(pa.int32()), *[none(pa.binary())] * 4], schema=_SEGMENTS)
        _, index, count = np.unique(name, return_index=True, return_counts=True)
        order = np.argsort(shard[index], kind="stable")
        index, count = index[order], np.minimum(count[order], 2)
        begin, rows = np.cumsum(size) - size, []
        cuts = np.searchsorted(shard[index], np.arange(shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            own = index[cuts[s]:cuts[s + 1]]
            length = size[own]
            at = np.arange(length.sum()) + np.repeat(begin[own] - np.cumsum(length) + length, length)
            rows.append((None, None, None, None, int(s), name[own].tobytes(), length.astype(np.uint8).tobytes(),
                         count[cuts[s]:cuts[s + 1]].astype(np.uint8).tobytes(), codes[at].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SEGMENTS.types)], schema=_SEGMENTS)


def _search_shard(table: pa.Table) -> pa.Table:
    """Index a shard's segments and report the windows of each that start in two or more places."""
    parts = table.select(["segments", "sizes", "weights", "codes"]).to_pylist()
    name = np.concatenate([np.frombuffer(p["segments"], np.int64) for p in parts])
    size = np.concatenate([np.frombuffer(p["sizes"], np.uint8) for p in parts]).astype(np.int64)
    weight = np.concatenate([np.frombuffer(p["weights"], np.uint8) for p in parts]).astype(np.int64)
    codes = np.concatenate([np.frombuffer(p["codes"], np.uint32) for p in parts])
    begin = np.cumsum(size) - size
    name, index, owner = np.unique(name, return_index=True, return_inverse=True)
    weight, size = np.bincount(owner, weight).astype(np.int64), size[index]
    codes = codes[np.arange(size.sum()) + np.repeat(begin[index] - np.cumsum(size) + size, size)]
    bits = FmIndex(codes, size, weight).repeated_windows(WINDOW)
    found = bits > 0
    return pa.table({"segment": pa.array(name[found]), "windows": pa.array(bits[found].view(np.int64))})


def _remove(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["text"] * with_text
    for batch in batches:
        repeats = batch.column("repeats")
        at, marks = repeats.offsets.to_numpy(), repeats.values
        first, bits = (marks.field(k).to_numpy(zero_copy_only=False) for k in ("first_window", "windows"))
        out = []
        for row, data, offsets in utf8_groups(batch.column("text")):
            words = find_words(data, offsets)
            docs = len(offsets) - 1
            own = slice(at[row], at[row + docs])
            doc = np.repeat(np.arange(docs), np.diff(at[row:row + docs + 1]))
            mark, shift = np.nonzero(bits[own].view(np.uint64)[:, None] >> np.arange(SEGMENT_WINDOWS, dtype=np.uint64) & np.uint64(1))
            start = words.first[doc[mark]] + first[own][mark] + shift
            cover = np.bincount(start, minlength=len(words.starts) + WINDOW + 1)
            cover[WINDOW:] -= np.bincount(start, minlength=len(cover))[:-WINDOW]
            kept = np.cumsum(cover)[:len(words.starts)] == 0
            # Kept words stay as they are; the byte after each becomes the space before the next one.
            edge = np.zeros(len(data) + 1, np.int8)
            edge[words.starts[kept]] += 1
            edge[words.ends[kept]] -= 1
            inside = np.cumsum(edge, dtype=np.int8)[:-1].astype(bool)
            number = np.append(0, np.cumsum(kept))[words.first]
            order = np.flatnonzero(kept)
            spaced = np.ones(len(order), dtype=bool)
            spaced[number[1:][number[1:] > number[:-1]] - 1] = False
            gaps = words.ends[order[spaced]]
            text = data.copy()
            text[gaps] = 32
            inside[gaps] = True
            ends = np.append(0, np.cumsum(inside))[offsets]
            text, sizes = text[inside].tobytes(), np.diff(words.first)
            for d in range(docs):
                left = text[ends[d]:ends[d + 1]]
                out.append((int(sizes[d]), int(sizes[d] - number[d + 1] + number[d]), sha256(left).hexdigest(), left.decode())[:3 + with_text])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c) for c in zip(*out)]], names=names)


def without_repeated_passages(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` and the text that is left.

    Every word goes that lies in a window of 35 words whose sequence also starts
    elsewhere, in the same document included; all copies go.  The words that are
    left are joined by one space.  A null text counts as empty and stays so.
    Rows without an id, or that share one, are documents of their own.
    """
    spark = documents.sparkSession
    number = F.col("doc_id").cast("long")
    texts = documents.select(number.alias("doc_id"), F.coalesce(number, F.xxhash64("text")).alias("doc"), F.hash("text").alias("version"), "text")
    most = ANCHOR_SEGMENTS
    counted = texts.select("text").mapInArrow(_count_anchors, "bucket int, slots binary").groupBy("bucket").applyInArrow(
        lambda table: _repeated_slots(table, most), "bucket int, flags binary, segments long, crowded binary, cut long").collect()  # 2**SLOT_BITS bits in all
    flags = np.zeros((SLOT_BUCKETS, (1 << SLOT_BITS) // SLOT_BUCKETS // 8), np.uint8)
    for r in counted:
        flags[r.bucket] = np.frombuffer(r.flags, np.uint8)
    crowded = np.sort(np.concatenate([np.zeros(0, np.int64), *[
        np.frombuffer(r.crowded, np.uint32) + r.bucket * ((1 << SLOT_BITS) // SLOT_BUCKETS) for r in counted]]).astype(np.int64))
    # A segment has about 13 windows.
    shards = 1 + sum(r.segments * (WINDOW + 12) + r.cut * 12 * WINDOW for r in counted) // SHARD_WORDS
    sent = spark.sparkContext.broadcast((flags.ravel(), crowded))
    segments = stored(texts.drop("doc_id").mapInArrow(lambda batches: _cut_segments(batches, *sent.value, shards), _SEGMENTS_DDL), "segments")
    found = segments.where("shard is not null").select("shard", "segments", "sizes", "weights", "codes") \
        .groupBy("shard").applyInArrow(_search_shard, "segment long, windows long")
    repeats = segments.where("shard is null").select("doc", "version", "first_window", "segment").join(found, "segment") \
        .groupBy("doc", "version").agg(F.collect_set(F.struct("first_window", "windows")).alias("repeats"))
    nothing = F.array().cast("array<struct<first_window:int,windows:bigint>>")
    return texts.join(repeats, ["doc", "version"], "left").select("doc_id", "text", F.coalesce("repeats", nothing).alias("repeats")) \
        .mapInArrow(lambda batches: _remove(batches, with_text),
                    "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text)


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeated passages take from it, and a digest of what is left."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False)
