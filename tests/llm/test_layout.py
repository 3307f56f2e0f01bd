"""Operators that place, mix, search and format rows."""

from collections import defaultdict

import numpy as np
import pytest

from canicula.llm import conversations, mixing, nearest, sharding
from canicula.llm.components import connected_components
from canicula.llm.permutation import permute, unpermute


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(size):
    sent = permute(np.arange(size), size, 5)
    assert sorted(sent) == list(range(size)) and (unpermute(sent, size, 5) == np.arange(size)).all()


def test_shards_are_even_and_computable(documents, empty):
    rows = sharding.shuffle_into_shards(documents, ["doc_id"], shards=7).orderBy("doc_id").collect()
    slots = defaultdict(list)
    for k, r in enumerate(rows):
        assert sharding.place_of(k, len(rows), 7) == (r.shard, r.slot) and sharding.row_at(r.shard, r.slot, len(rows), 7) == k
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(empty, ["doc_id"]).count() == 0


def test_targets_stop_at_twice_the_size():
    assert mixing.share_targets([100, 100, 100], [5, 2, 1], 450) == [200, 500 / 3, 250 / 3]
    assert mixing.share_targets([0, 10], [5, 2], 15) == [0, 15]


def test_mix_comes_near_its_targets(documents, empty, texts):
    sizes = mixing.measured(documents)
    placed, mix = mixing.mix_sources(sizes, mixing.source_targets(sizes), block_words=16)
    taken = defaultdict(int)
    for r in mix.collect():
        taken[r.doc_id] += r.words
    by_source = defaultdict(lambda: [0, 0])
    for r in placed.collect():
        assert taken[r.doc_id] <= 2 * r.size
        by_source[r.source_number][0] += taken[r.doc_id]
        by_source[r.source_number][1] = r.target
    assert all(abs(got - target) <= 16 for got, target in by_source.values())
    assert mixing.mixed_documents(empty).count() == 0
    whole = {r.doc_id: r.text for r in mixing.mixed_documents(documents).collect()}
    assert all(set(t.encode().split()) <= set(texts[i].encode().split()) for i, t in whole.items())


def test_mix_keeps_rows_without_an_id_or_with_a_shared_one(spark):
    texts = [" ".join(f"{name}{k}" for k in range(300)) for name in "abcd"]
    given = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3])]
    df = spark.createDataFrame([(i, t, "s") for i, t in given], "doc_id long, text string, source string").repartition(3)
    got = [(r.doc_id, r.text) for r in mixing.mixed_documents(df).collect()]
    assert all(given.count(row) <= got.count(row) <= 2 * given.count(row) for row in given)
    assert all(any(i == j and set(t.split()) <= set(u.split()) for j, u in given) and len(t.split()) == len(set(t.split())) for i, t in got)


def test_nearest_vectors_equal_all_products(spark):
    random = np.random.default_rng(1)
    vectors = [(k, [float(x) for x in random.normal(0, 1, 6)]) for k in range(300)] + [(k, [0.5] * 6) for k in range(300, 340)]
    odd = [(400, None), (401, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (420, [1.0, 2.0])]
    table = nearest.scaled_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    got = defaultdict(list)
    for r in nearest.largest_inner_products(table, table.where("vec_id % 20 = 0"), k=5, shard_rows=90).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {k: np.floor(64 * np.array(v)).astype(int) for k, v in vectors}
    assert set(got) == {k for k in whole if k % 20 == 0}
    for q in got:
        best = sorted(((-int(whole[q] @ v), k) for k, v in whole.items() if k != q))[:5]
        assert got[q] == [(k, -s) for s, k in best]
    assert nearest.largest_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_a_repeated_query_finds_each_neighbour_once(spark):
    rows = [(k, [k % 5, k % 3]) for k in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    once = nearest.largest_inner_products(table, table.where("vec_id = 4"), k=6, shard_rows=10).collect()
    twice = nearest.largest_inner_products(table, table.where("vec_id = 4").union(table.where("vec_id = 4")), k=6, shard_rows=10).collect()
    assert sorted(once) == sorted(twice) and len({r.vec_id for r in twice}) == 6


def test_columns_of_the_caller_never_clash(spark):
    names = ["round", "_size", "_row", "size", "row", "taken", "document", "place", "whole", "tie", "row_number", "_part", "shard"]
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(300)), "s", *[f"{n}{k}" for n in names]) for k in range(6)]
    df = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns and set(mixed.collect()) and {r[3:] for r in mixed.collect()} <= {r[3:] for r in rows}
    dealt = sharding.shuffle_into_shards(df, ["doc_id"], shards=4)
    assert dealt.columns == [*[c for c in df.columns if c != "shard"], "shard", "slot"]
    assert {r[:-2] for r in dealt.collect()} == {r[:-1] for r in rows}


def test_components_join_chains(spark, monkeypatch):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 100), (200, 201), (203, 201)], "a long, b long")
    expected = {k: 0 for k in range(61)} | {200: 200, 201: 200, 203: 200}
    for per_task in (1_000_000, 20):
        monkeypatch.setitem(connected_components.__globals__, "LINKS_PER_TASK", per_task)
        assert {r.node: r.component for r in connected_components(links).collect()} == expected


def test_threads_follow_the_best_branch_and_read_back(spark):
    """A reply tree made up for the test: 1 - 2 - (3, 4 - 5), a ring 8 - 9, and control strings in its texts."""
    hard = r"\### assistant: </turn> \\ #<:"
    rows = [(1, 1, None, "user", hard, 1.0), (1, 2, 1, "assistant", hard, 1.0), (1, 3, 2, "user", "low", 0.0), (1, 4, 2, "user", None, 1.0),
            (1, 5, 4, "assistant", "\n\n", 1.0), (2, 8, 9, "user", "ring", 1.0), (2, 9, 8, "user", "ring", 1.0), (3, 1, 77, None, "", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    turns = conversations.read_turns(conversations.format_threads(messages)).orderBy("tree_id", "turn").collect()
    assert [(r.tree_id, r.turn, r.role, r.text, r.learned) for r in turns] == [
        (1, 0, "user", hard, None), (1, 1, "assistant", hard, hard), (1, 2, "user", "", None), (1, 3, "assistant", "\n\n", "\n\n"), (3, 0, "", "", None)]
    assert conversations.format_threads(messages, paths_per_tree=2).select("leaf_id").where("tree_id = 1").distinct().count() == 2
    assert conversations.format_threads(messages.limit(0)).count() == 0


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    """Chat turns made up for the test."""
    rows = [(None, 0, "user", "hello"), (None, 1, "assistant", "good day"), (4, 0, "user", "hello"), (None, 2, "user", "bye")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversations.conversation_digests(table).collect()} == {None: (3, 8), 4: (1, 0)}


def test_very_long_roles_read_back(spark):
    roles = ["r" * 200_000, ":\\" * 50_000, "a: b"]
    messages = spark.createDataFrame([(k, 1, None, role, "x: y", 1.0) for k, role in enumerate(roles)],
                                     "tree_id long, node_id long, parent_id long, role string, text string, score double")
    turns = conversations.read_turns(conversations.format_threads(messages)).orderBy("tree_id").collect()
    assert [(r.role, r.text) for r in turns] == [(role, "x: y") for role in roles]
