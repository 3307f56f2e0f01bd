"""Exact join of documents whose word shingles have a Jaccard similarity of 0.8 or more.

Two sets this similar differ in few elements.  If all possible shingles are hashed
into more segments than that, the two sets agree on some segments entirely, so
each document is indexed by hashes of what it holds in single segments.

* Documents are treated in bands of similar size, each with its own number of segments.
* There are more segments than needed, and only the cheapest are used: those
  with most shingles that are not common all over the corpus.
* In small sets, segments may differ by one element: they are also indexed with
  each single element left out.
* An empty segment says nothing; where one would be used, the set is indexed once
  more under another hashing.

Documents that share an entry are candidates.  Long ones also share entries by
chance, more often the larger the corpus is.  So each has a profile: how many of its
shingles fall in each of some hundred slots.  Where two profiles differ by more than
similar sets can, the pair is no candidate.  Only texts of candidates move.  Large groups of candidates are split
by the rarest elements of their sets.  Then they are compared exactly, group by
group: chosen leaders with all others, until only one component per group is left
that was not compared in full.  No pair that could join two components is skipped,
and members that are joined already cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicula.llm.components import connected_components, joined_links
from canicula.llm.storage import stored
from canicula.llm.words import find_words, mix, shingle_sets, utf8_groups
from canicula.sources.tables import read_table

PER_CENT = 80
SMALLEST = PER_CENT // (100 - PER_CENT)  # smaller sets are similar only if equal
BAND_GROWTH = 1.5
ONE_DELETION_UP_TO = 3
REHASHED = 6
SLOTS = 1 << 20
SHINGLES_PER_BUCKET = 4_000_000
FIRST_LEADERS = 16
LEADER_GROWTH = 64
LEADER_BYTES = 16 << 20
SALT_ROWS = 1024
PROFILED_FROM = 400
PAIRED_UP_TO = 16
ID_BITS = 1 << 25
BITMAP_BITS = 1 << 15  # of one bitmap in Spark

_DESCRIBED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("slot", pa.int64()), ("seen", pa.int64()), ("profile", pa.binary())])
_ENTRIES = pa.schema([("bucket", pa.int64()), ("low", pa.binary()), ("high", pa.binary()), ("place", pa.binary()), ("ids", pa.binary()),
                      ("links", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_MATCHES = pa.schema([*_LINKS, ("by_chance", pa.bool_())])
_PACKED = pa.schema([("bucket", pa.int64()), ("low", pa.binary()), ("high", pa.binary()), ("place", pa.binary()), ("sets", pa.binary())])
_SHARED = pa.schema([(name, pa.int64()) for name in ("component", "doc_id", "n", "own", "token", "held")])
_SETS = "doc_id long, component long, shingles binary"


def ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def band_limits(longest: int) -> np.ndarray:
    """Smallest set size of each band, and one more limit above ``longest``."""
    limits = [SMALLEST]
    while limits[-1] <= longest:
        limits.append(max(limits[-1] + 1, int(limits[-1] * BAND_GROWTH)))
    return np.array(limits)


def most_differences(smaller: int) -> int:
    """Largest number of elements in which a set of this size and a similar one that is not smaller can differ."""
    return (smaller + smaller * 100 // PER_CENT) * (100 - PER_CENT) // (100 + PER_CENT)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each set's values (mod 2**64)."""
    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return total[first[1:]] - total[first[:-1]]


def profile(tokens: np.ndarray) -> bytes | None:
    """How many elements of a long set fall in each slot, about eight slots for 64 elements."""
    if len(tokens) < PROFILED_FROM:
        return None
    slots = 1 << (len(tokens) // 8).bit_length()
    return np.minimum(np.bincount((tokens & np.uint64(slots - 1)).astype(np.int64), minlength=slots), 255).astype(np.uint8).tobytes()


def may_be_similar(a: bytes, b: bytes, elements: int) -> bool:
    """False only for profiles of sets that are not similar; ``elements`` is the sum of their sizes.

    The sets differ in at least as many elements as their slots do.
    """
    slots = min(len(a), len(b))
    a, b = (np.minimum(np.frombuffer(p, np.uint8).reshape(-1, slots).sum(axis=0, dtype=np.int64), 255) for p in (a, b))
    return int(np.abs(a - b).sum()) * (100 + PER_CENT) <= elements * (100 - PER_CENT)


def index_entries(tokens: np.ndarray, first: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of sets: hashes, and the set that each belongs to.

    Any two sets that are similar but not equal share at least one entry.
    ``common`` flags the slots (low bits of a shingle) of frequent shingles.
    Entries of sets that have a profile are odd, all others even.
    """
    sizes = np.diff(first)
    limits = band_limits(int(sizes.max(initial=0)))
    band = np.searchsorted(limits, sizes, side="right") - 1
    owner = np.flatnonzero(band >= 0)
    lower = owner[(band[owner] > 0) & (-(-sizes[owner] * PER_CENT // 100) < limits[band[owner]])]
    owner, band = np.append(owner, lower), np.append(band[owner], band[lower] - 1)
    differ = np.array([most_differences(int(top) - 1) for top in limits[1:]] + [0])
    hashes, owners = [], []

    def marked(entries: np.ndarray, bands: np.ndarray) -> np.ndarray:
        return entries & ~np.uint64(1) | (limits[bands] >= PROFILED_FROM).astype(np.uint64)

    for depth in range(REHASHED + 1):
        if not len(owner):
            break
        need = differ[band] + 1
        small = differ[band] <= ONE_DELETION_UP_TO
        segments = np.where(small, -(-need // 2), need + need // 4 + 1)
        base = np.cumsum(segments) - segments
        count = sizes[owner]
        entry = np.repeat(np.arange(len(owner)), count)
        token = tokens[np.arange(count.sum()) + np.repeat(first[owner] - np.cumsum(count) + count, count)]
        spread = mix(token + np.uint64((depth + 1) * 0x51ED270B9F))
        segment = base[entry] + ((spread >> np.uint64(32)) * segments[entry].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        held, content = np.bincount(segment, minlength=segments.sum()), np.zeros(segments.sum(), np.uint64)
        np.add.at(content, segment, spread)
        rare = np.bincount(segment, ~common[(token & np.uint64(SLOTS - 1)).astype(np.int64)], minlength=len(held))
        of = np.repeat(np.arange(len(owner)), segments)
        name = mix((np.arange(len(of)) - base[of]).astype(np.uint64) + np.uint64(1 << 32) * (band[of] * 16 + depth + 1).astype(np.uint64))
        order = np.lexsort((content, -held, -rare, of))
        used = np.zeros(len(of), dtype=bool)
        used[order] = np.arange(len(of)) - base[of] < np.where(small, segments, need)[of]
        without = small[entry]
        empty = np.zeros(len(owner), dtype=bool)
        empty[of[used & (held == 0)]] = True
        empty[entry[without & (held[segment] == 1)]] = True
        used &= held > 0
        without &= held[segment] > 1
        hashes += [marked(mix(content[used] ^ name[used]), band[of[used]]),
                   marked(mix((content[segment] - spread)[without] ^ name[segment][without]), band[entry[without]])]
        owners += [owner[of[used]], owner[entry[without]]]
        if depth == REHASHED:
            hashes.append(marked(mix(band[empty].astype(np.uint64)), band[empty]))
            owners.append(owner[empty])
        owner, band = owner[empty], band[empty]
    return np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size and fingerprint; then the slots of shingles that
    turn up in far more of this task's documents than others."""
    seen, distinct = np.zeros(SLOTS, np.int64), set()
    for batch in batches:
        ids = batch.column("doc_id")
        for row, data, offsets in utf8_groups(batch.column("text")):
            tokens, first = shingle_sets(find_words(data, offsets, lower=True))
            a, b = _sums(mix(tokens), first), _sums(mix(tokens ^ np.uint64(0xABCDEF)), first)
            new = np.zeros(len(a), dtype=bool)
            for k, key in enumerate(a.tolist()):
                if key not in distinct:
                    distinct.add(key)
                    new[k] = True
            seen += np.bincount((tokens[np.repeat(new, np.diff(first))] & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays([ids.slice(row, len(a)), pa.array(np.diff(first)), pa.array(a.view(np.int64)),
                                              pa.array(b.view(np.int64)), none, none,
                                              pa.array([profile(tokens[i:j]) for i, j in zip(first, first[1:])], pa.binary())], schema=_DESCRIBED)
    slots = np.flatnonzero(seen >= 8 * (seen.mean() + 1))
    none = pa.nulls(len(slots), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(slots), pa.array(seen[slots]),
                                      pa.nulls(len(slots), pa.binary())], schema=_DESCRIBED)


def _links_to_first(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For hashes in ascending order: which rows stand for all with their hash,
    distinct links from the other rows' ids to the first, and which rows may share
    their hash by chance.  These are few to a hash, have profiles, and are not linked.

    Where many with profiles share a hash, enough of them stand for it to be many again.
    """
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    sharing, profiled = np.diff(np.append(heads, len(hashes))), hashes & np.uint64(1) == 1
    turn, leader = np.arange(len(hashes)) - np.repeat(heads, sharing), np.repeat(ids[heads], sharing)
    by_chance = profiled & np.repeat(sharing <= PAIRED_UP_TO, sharing)
    links = np.stack([ids, leader], axis=1)[~by_chance & (ids != leader)]
    return turn <= np.where(profiled, PAIRED_UP_TO, 0), np.unique(links, axis=0) if len(links) else links, by_chance


def _pairs(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids that share a hash, and how many they share; hashes are in ascending order."""
    pairs, counts = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
    for k in range(1, PAIRED_UP_TO):
        same = (hashes[k:] == hashes[:-k]) & (ids[k:] != ids[:-k])
        if same.any():
            found, times = np.unique(np.sort(np.stack([ids[k:][same], ids[:-k][same]], axis=1), axis=1), axis=0, return_counts=True)
            pairs.append(found)
            counts.append(times)
    pairs, place = np.unique(np.concatenate(pairs), axis=0, return_inverse=True)
    return pairs, np.bincount(place.reshape(-1), np.concatenate(counts), len(pairs)).astype(np.int64)


def _index(batches: Iterator[pa.RecordBatch], common: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Entries of a task's documents, packed by bucket.  Of documents that share
    an entry here only the first is passed on, or the first few long ones; the others are linked to it."""
    distinct: set[int] = set()
    for turn, batch in enumerate(batches):
        ids = batch.column("doc_id").to_numpy()
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, data, offsets in utf8_groups(batch.column("text")):
            tokens, first = shingle_sets(find_words(data, offsets, lower=True))
            sums, sizes = _sums(mix(tokens), first).tolist(), np.diff(first)
            new = np.array([s not in distinct and not distinct.add(s) for s in sums], dtype=bool)
            kept = np.flatnonzero(new)
            tokens, first = tokens[np.repeat(new, sizes)], np.append(0, np.cumsum(sizes[kept]))
            found, owner = index_entries(tokens, first, common)
            hashes.append(found)
            places.append(row + kept[owner])
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        hashes &= np.uint64((1 << 48) - 1)
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        passed, links, _ = _links_to_first(hashes, ids[places])
        hashes, places = hashes[passed], places[passed]
        bucket = (mix(hashes) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        hashes, places = hashes[order], places[order]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [((turn + int(ids[0])) % buckets, b"", b"", b"", b"", links.astype(np.int64).tobytes())] if len(links) else []
        for b in np.flatnonzero(np.diff(cuts)):
            part, who = hashes[cuts[b]:cuts[b + 1]], places[cuts[b]:cuts[b + 1]]
            known, place = np.unique(who, return_inverse=True)
            rows.append((int(b), part.astype(np.uint32).tobytes(), (part >> np.uint64(32)).astype(np.uint16).tobytes(),
                         place.astype(np.uint32 if len(known) > 65535 else np.uint16).tobytes(), ids[known].astype(np.int64).tobytes(), b""))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ENTRIES.types)], schema=_ENTRIES)


def _match(table: pa.Table) -> pa.Table:
    """Link the documents of one bucket that share an entry; pairs that may do so by chance are flagged."""
    hashes, owners, links = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    for row in table.to_pylist():
        links.append(np.frombuffer(row["links"], np.int64).reshape(-1, 2))
        low, ids = np.frombuffer(row["low"], np.uint32), np.frombuffer(row["ids"], np.int64)
        if len(low):
            hashes.append(low | np.frombuffer(row["high"], np.uint16).astype(np.uint64) << np.uint64(32))
            owners.append(ids[np.frombuffer(row["place"], np.uint16 if len(ids) <= 65535 else np.uint32)])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    _, found, by_chance = _links_to_first(hashes, owners)
    pairs, shared = _pairs(hashes[by_chance], owners[by_chance])
    # Pairs that share several entries are hardly there by chance; linked, a group of them takes few rows.
    found = joined_links(np.concatenate([*links, found, pairs[shared > 1]]))
    both = np.concatenate([found, pairs[shared == 1]])
    return pa.table([pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(np.arange(len(both)) >= len(found))], schema=_MATCHES)


def _not_by_chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose profiles are as close as those of similar sets."""
    for batch in batches:
        profiles = zip(*[batch.column(c).to_pylist() for c in ("profile_a", "profile_b", "n_a", "n_b")])
        yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(a, b, n + m) for a, b, n, m in profiles], pa.bool_()))


def _with_ids_of(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts whose id may be in ``groups``, by a bit table of fixed size; they do not move for it."""
    place = F.pmod("doc_id", F.lit(ID_BITS))
    maps = groups.groupBy(F.floor(place / BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(F.pmod(place, F.lit(BITMAP_BITS))).alias("bits"))
    table = np.zeros((ID_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.collect():  # 4 MB at most
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    known = texts.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy() % ID_BITS
            yield batch.filter(pa.array(known.value[ids >> 3] >> (ids & 7).astype(np.uint8) & 1 == 1))

    return texts.where("doc_id is not null").mapInArrow(held, texts.schema)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in utf8_groups(batch.column("text")):
            tokens, first = shingle_sets(find_words(data, offsets, lower=True))
            part = batch.slice(row, len(first) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("component"), pa.array([tokens[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                names=["doc_id", "component", "shingles"])


def _elements(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Elements of a task's sets, packed by bucket; ``own`` tells sets apart that share an id."""
    for batch in batches:
        packed = pc.binary_length(batch.column("shingles")).to_numpy().astype(np.int64) // 8
        tokens = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column("shingles")]])
        sets = np.stack([batch.column("component").to_numpy(), batch.column("doc_id").to_numpy(), packed,
                         (_sums(mix(tokens), np.append(0, np.cumsum(packed))) >> np.uint64(33)).astype(np.int64)]).tobytes()
        bucket = (mix(tokens) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        tokens, row = tokens[order], np.repeat(np.arange(len(batch), dtype=np.uint32), packed)[order]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        parts = [(b, slice(cuts[b], cuts[b + 1])) for b in np.flatnonzero(np.diff(cuts))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(b) for b, _ in parts], pa.int64()), pa.array([tokens[p].astype(np.uint32).tobytes() for _, p in parts], pa.binary()),
             pa.array([(tokens[p] >> np.uint64(32)).astype(np.uint32).tobytes() for _, p in parts], pa.binary()),
             pa.array([row[p].tobytes() for _, p in parts], pa.binary()), pa.array([sets] * len(parts), pa.binary())], schema=_PACKED)


def _held_by_others(table: pa.Table) -> pa.Table:
    """The elements of one bucket that several sets of a group hold, and how many do."""
    tokens, sets = [np.zeros(0, np.uint64)], [np.zeros((4, 0), np.int64)]
    for row in table.to_pylist():
        tokens.append(np.frombuffer(row["low"], np.uint32) | np.frombuffer(row["high"], np.uint32).astype(np.uint64) << np.uint64(32))
        sets.append(np.frombuffer(row["sets"], np.int64).reshape(4, -1)[:, np.frombuffer(row["place"], np.uint32)])
    tokens, sets = np.concatenate(tokens), np.concatenate(sets, axis=1)
    order = np.lexsort((tokens, sets[0]))
    tokens, sets = tokens[order], sets[:, order]
    heads = np.flatnonzero(np.append(True, (tokens[1:] != tokens[:-1]) | (sets[0, 1:] != sets[0, :-1]))[:len(tokens)])
    held = np.repeat(np.diff(np.append(heads, len(tokens))), np.diff(np.append(heads, len(tokens))))
    shared = held > 1
    return pa.table([*[pa.array(c[shared]) for c in sets], pa.array(tokens[shared].view(np.int64)), pa.array(held[shared])], schema=_SHARED)


def _regrouped(candidates: DataFrame) -> DataFrame:
    """Split candidate groups that are too large to be compared in one round.

    Long documents share entries by chance, and chains of them grow with the
    corpus.  Order each set's elements from the rarest in its group to the most
    common: two similar sets share one of the first ``n - ceil(0.8 n) + 1``.
    Elements of one set only can't be shared, so they use up places and need
    not move again.  Sets left without a partner are similar to none.
    """
    sizes = candidates.groupBy("component").agg(F.sum(F.length("shingles")).alias("bytes"))
    large = stored(sizes.where(F.col("bytes") > LEADER_BYTES), "large-groups")
    held = large.agg(F.sum("bytes")).first()[0]
    if held is None:
        return candidates
    inside, own, buckets = candidates.join(large, "component", "left_semi"), ["doc_id", "own"], 1 + held // 8 // SHINGLES_PER_BUCKET
    shared = stored(inside.select("component", "doc_id", "shingles").mapInArrow(lambda batches: _elements(batches, buckets), ddl(_PACKED))
                    .groupBy("bucket").applyInArrow(_held_by_others, ddl(_SHARED)), "shared-elements")
    places = F.count(F.lit(1)) - F.ceil(F.first("n") * PER_CENT / 100) + 1
    open_ = shared.groupBy(*own).agg(places.alias("places")).where("places > 0")
    first = shared.join(open_, own).withColumn("place", F.row_number().over(Window.partitionBy(*own).orderBy("held", "token"))).where("place <= places")
    links = first.select(F.col("doc_id").alias("a"), F.min("doc_id").over(Window.partitionBy("component", "token")).alias("b")).where("a <> b")
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    split = stored(inside.drop("component").join(groups, "doc_id").select("doc_id", "component", "shingles"), "candidates")
    return candidates.join(large, "component", "left_anti").select("doc_id", "component", "shingles").unionByName(split)


class _Leaders:
    """Sets of a group's leaders, with an index from shingle to leaders."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(tokens, kind="stable")
        self.ids, self.sizes = np.array(ids), np.array([len(s) for s in sets])
        self.tokens, self.owner = tokens[order], owner[order]

    def similar(self, tokens: np.ndarray) -> np.ndarray:
        """Ids of the leaders that are similar to a set."""
        left, right = np.searchsorted(self.tokens, tokens), np.searchsorted(self.tokens, tokens, side="right")
        count = right - left
        at = np.arange(count.sum()) + np.repeat(left - np.cumsum(count) + count, count)
        shared = np.bincount(self.owner[at], minlength=len(self.ids))
        return self.ids[100 * shared >= PER_CENT * (self.sizes + len(tokens) - shared)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group, leaders first: compare each leader with the others
    once, shared out among the parts of a group, and with the members of this part."""
    group, salts, ids, sets, leaders = None, 1, [], [], None

    def led() -> tuple[_Leaders, list[tuple[int, int]]]:
        known = _Leaders(ids, sets)
        # Rows arrive in any order; all parts must share out the leaders by the same one.
        own = sorted(range(len(ids)), key=lambda k: (ids[k], sets[k].tobytes()))[group[1]::salts]
        return known, [(ids[k], other) for k in own for other in known.similar(sets[k]) if other != ids[k]]

    def sent(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k[c] for k in links], pa.int64()) for c in (0, 1)], schema=_LINKS)

    for batch in batches:
        links = []
        for row in batch.to_pylist():
            if (row["component"], row["salt"]) != group:
                if ids and leaders is None:
                    links += led()[1]
                group, salts, ids, sets, leaders = (row["component"], row["salt"]), row["salts"], [], [], None
            tokens = np.frombuffer(row["shingles"], np.uint64)
            if not row["follows"]:
                ids.append(row["doc_id"])
                sets.append(tokens)
                continue
            if leaders is None:
                leaders, found = led()
                links += found
            links += [(row["doc_id"], other) for other in leaders.similar(tokens)]
        yield sent(links)
    if ids and leaders is None:
        yield sent(led()[1])


def _verified(candidates: DataFrame) -> DataFrame:
    """Links between similar sets (doc_id, component, shingles) of each component,
    enough of them to join all that are connected.

    The first round has few leaders, which join most members; later ones have more.
    """
    spark = candidates.sparkSession
    members = stored(candidates.select("doc_id", "component", F.length("shingles").cast("long").alias("bytes"),
                                       F.col("doc_id").alias("part"), F.lit(False).alias("led")), "members")
    links, most = spark.createDataFrame([], ddl(_LINKS)), FIRST_LEADERS
    while True:
        parts = members.groupBy("component", "part").agg(F.count(F.lit(1)).alias("size"))
        groups = parts.groupBy("component").agg(F.max_by("part", F.struct("size", "part")).alias("largest"), F.sum("size").alias("members"))
        waiting = members.join(groups, "component").where("not led and part <> largest")
        turn = Window.partitionBy("component").orderBy(F.xxhash64("doc_id"), "doc_id")
        leaders = stored(waiting.withColumn("turn", F.row_number().over(turn)).withColumn("before", F.sum("bytes").over(turn) - F.col("bytes"))
                         .where((F.col("turn") <= most) & (F.col("before") < LEADER_BYTES))
                         .select("doc_id", "component", F.ceil(F.col("members") / SALT_ROWS).cast("int").alias("salts")), "leaders")
        if leaders.isEmpty():
            return links
        open_groups = leaders.select("component", "salts").distinct()
        first = candidates.join(leaders.drop("component"), "doc_id").select(
            "component", "salts", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), F.lit(False).alias("follows"), "doc_id", "shingles")
        others = candidates.join(leaders.select("doc_id"), "doc_id", "left_anti").join(open_groups, "component").select(
            "component", "salts", F.pmod(F.xxhash64("doc_id"), F.col("salts").cast("long")).cast("int").alias("salt"),
            F.lit(True).alias("follows"), "doc_id", "shingles")
        found = first.unionByName(others).repartition("component", "salt").sortWithinPartitions("component", "salt", "follows") \
            .mapInArrow(_compare, ddl(_LINKS))
        links = stored(links.unionByName(found), "similar")
        parts = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("joined"))
        members = stored(members.join(parts, "doc_id", "left").join(leaders.select("doc_id", F.lit(True).alias("now")), "doc_id", "left").select(
            "doc_id", "component", "bytes", F.coalesce("joined", "doc_id").alias("part"), (F.col("led") | F.coalesce("now", F.lit(False))).alias("led")), "members")
        most *= LEADER_GROWTH


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document (doc_id, text).

    A document's set holds its distinct five-word shingles, A-Z lower-cased; a
    shorter text is one shingle.  Documents are linked at a Jaccard similarity of
    0.8 or more, and a component is named by its smallest id.  Texts that are null
    or without words have an empty set and are linked with nothing.  Rows that share
    an id are one document to the links; a row without one is in the group of an
    equal text that has an id, or else in none (null).
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(_describe, ddl(_DESCRIBED)), "described")
    sets = described.where("slot is null")
    documents_, shingles = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    common = np.zeros(SLOTS, dtype=bool)
    frequent = described.where("slot is not null").groupBy("slot").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= 16 + documents_ // 10_000)
    common[[r.slot for r in frequent.collect()]] = True  # at most SLOTS rows

    same = ["n_shingles", "set_a", "set_b"]
    first = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    classes = stored(sets.join(first, same, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "classes")

    flags, buckets = spark.sparkContext.broadcast(common), 1 + shingles // SHINGLES_PER_BUCKET
    matches = stored(texts.where("doc_id is not null").mapInArrow(lambda batches: _index(batches, flags.value, buckets), ddl(_ENTRIES))
                     .groupBy("bucket").applyInArrow(_match, ddl(_MATCHES)), "matches")
    pairs = matches.where("by_chance").select("a", "b").distinct()
    for c in "ab":
        pairs = pairs.join(sets.where("profile is not null").select(
            F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("profile").alias(f"profile_{c}")), c)
    shared = matches.where("not by_chance").select("a", "b").unionByName(pairs.mapInArrow(_not_by_chance, ddl(_LINKS)))
    a, b = (classes.select(F.col("doc_id").alias(c), F.col("first_id").alias(f"first_{c}")) for c in "ab")
    shared = shared.distinct().join(a, "a").join(b, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    groups = connected_components(shared).withColumnRenamed("node", "doc_id")
    candidates = stored(_with_ids_of(groups, texts).join(groups, "doc_id").select("doc_id", "component", "text").mapInArrow(_sets, _SETS), "candidates")
    joined = connected_components(_verified(_regrouped(candidates))).withColumnRenamed("node", "first_id")
    return classes.join(joined, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.
    Rows that share this id all stay, and so do rows without one."""
    kept = near_duplicate_groups(documents).where("doc_id is null or doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
