"""Operators on texts against brute-force versions over the whole small corpus."""

import os
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canicula.llm import decontamination, languages, near_duplicates, repeated_passages, secrets, token_files
from canicula.llm.components import joined_links
from canicula.llm.storage import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def found(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("leader_bytes", [near_duplicates.LEADER_BYTES, 40])  # the small one splits every group by its rarest elements
def test_near_duplicates_equal_all_pairs(documents, empty, texts, monkeypatch, leader_bytes):
    monkeypatch.setattr(near_duplicates, "LEADER_BYTES", leader_bytes)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = found(near_duplicates.near_duplicate_groups(documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.first_of_each_group(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_similar_small_sets_share_an_index_entry():
    random, common = np.random.default_rng(3), np.zeros(near_duplicates.SLOTS, dtype=bool)
    for size in [*range(4, 40)] * 6:
        one = np.unique(random.integers(0, 1 << 52, size, dtype=np.uint64))
        two = one[random.permutation(len(one))[:-(-len(one) * 4 // 5)]]
        tokens, first = np.concatenate([one, np.sort(two)]), np.array([0, len(one), len(one) + len(two)])
        entries, owner = near_duplicates.index_entries(tokens, first, common)
        assert len(one) == len(two) or set(entries[owner == 0]) & set(entries[owner == 1]), size


def test_profiles_tell_long_sets_apart_and_keep_all_similar_pairs():
    r = np.random.default_rng(5)
    for size in [400, 511, 512, 700, 1023, 1500, 4000, 9000] * 4:
        one, new = (np.unique(r.integers(0, 1 << 52, size, dtype=np.uint64)) for _ in range(2))
        differ = len(one) // 9  # as many as similar sets of this size can replace
        for other in (np.append(one[differ:], new[:differ]), one[:-(-len(one) * 4 // 5)]):
            a, b = near_duplicates.profile(one), near_duplicates.profile(other)
            assert b is None or near_duplicates.may_be_similar(a, b, len(one) + len(other)), size
        assert not near_duplicates.may_be_similar(near_duplicates.profile(one), near_duplicates.profile(new), len(one) + len(new)), size


def test_long_sets_sharing_an_entry_are_pairs_if_few_and_linked_if_many():
    few, ids = np.array([7, 7, 7, 9], np.uint64), np.array([4, 2, 3, 1])
    passed, links, by_chance = near_duplicates._links_to_first(few, ids)
    assert passed.all() and by_chance.all() and not len(links)
    pairs, shared = near_duplicates._pairs(np.append(few, np.array([11, 11], np.uint64)), np.append(ids, [2, 4]))
    assert pairs.tolist() == [[2, 3], [2, 4], [3, 4]] and shared.tolist() == [1, 2, 1]
    many = np.arange(near_duplicates.PAIRED_UP_TO * 2)
    passed, links, _ = near_duplicates._links_to_first(np.full(len(many), 7, np.uint64), many)
    assert links.tolist() == [[k, 0] for k in many[1:]] and passed.sum() < len(many)
    again = np.append(many[passed], 99)  # with one of another task
    _, links, by_chance = near_duplicates._links_to_first(np.full(len(again), 7, np.uint64), again)
    assert [99, 0] in links.tolist() and not by_chance.any()


def test_only_texts_of_given_ids_are_kept(spark):
    ids = [-5, 0, 3, 40_000, near_duplicates.ID_BITS - 1, 1 << 40]
    texts = spark.createDataFrame([(i, str(i)) for k in ids for i in (k, k + 1)] + [(None, "none")], "doc_id long, text string")
    kept = near_duplicates._with_ids_of(spark.createDataFrame([(i,) for i in ids], "doc_id long"), texts)
    assert sorted({r.doc_id for r in kept.collect()}) == sorted({*ids, near_duplicates.ID_BITS})  # the last shares its bit with 0


def test_large_groups_split_without_losing_a_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEADER_BYTES", 1)
    r = np.random.default_rng(8)
    common, sets = np.arange(1, 400, dtype=np.uint64), {}
    for k in range(120):  # chance sets with common elements, each followed by a copy that differs a little
        base = np.unique(np.append(r.integers(1000, 1 << 50, r.integers(1, 60), dtype=np.uint64), r.choice(common, r.integers(1, 60))))
        sets[3 * k] = base
        sets[3 * k + 1] = np.unique(np.append(base[r.random(len(base)) > 0.12], r.integers(1000, 1 << 50, len(base) // 12, dtype=np.uint64)))
        sets[3 * k + 2] = np.unique(r.choice(common, r.integers(1, 9)))
    rows = [(i, 7, bytearray(v.tobytes())) for i, v in sets.items() if len(v)] + [(0, 7, bytearray(sets[3].tobytes()))]  # an id with two sets
    found = near_duplicates._regrouped(spark.createDataFrame(rows, near_duplicates._SETS).repartition(3))
    group = {}
    for row in found.collect():
        group.setdefault(row.doc_id, set()).add(row.component)
    assert len({c for g in group.values() for c in g}) > 20
    pairs = [(a, b) for a, _, v in rows for b, _, w in rows if a < b
             for x, y in [(set(np.frombuffer(v, np.uint64).tolist()), set(np.frombuffer(w, np.uint64).tolist()))] if 100 * len(x & y) >= 80 * len(x | y)]
    assert len(pairs) > 50 and all(group[a] & group[b] for a, b in pairs)


def test_parts_of_a_group_compare_every_leader_whatever_order_they_arrive_in():
    leaders = [{"component": 1, "salts": 2, "follows": False, "doc_id": k, "shingles": np.arange(k // 2 * 100, k // 2 * 100 + 9, dtype=np.uint64).tobytes()}
               for k in range(8)]
    links = set()
    for salt, order in enumerate([[0, 2, 1, 3, 4, 6, 5, 7], [2, 0, 3, 1, 6, 4, 7, 5]]):
        part = pa.RecordBatch.from_pylist([leaders[k] | {"salt": salt} for k in order])
        links |= {frozenset(pair.values()) for batch in near_duplicates._compare(iter([part])) for pair in batch.to_pylist()}
    assert links == {frozenset((k, k + 1)) for k in range(0, 8, 2)}


def test_repeated_passages_equal_counted_windows(documents, empty, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    windows = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = found(repeated_passages.without_repeated_passages(documents))
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if windows[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), left), i
        assert got[i].kept_sha256 == sha256(left.encode()).hexdigest()
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_edges_of_a_frequent_passage_are_spread_over_shards(spark, monkeypatch):
    from tests.llm.conftest import prose

    passage = prose(1, 60)
    words = {k: prose(1000 + k, 40) + passage + prose(5000 + k, 40) for k in range(300)}
    df = spark.createDataFrame([(k, " ".join(w)) for k, w in words.items()], "doc_id long, text string").repartition(3)
    tables, store = [], repeated_passages.stored
    monkeypatch.setattr(repeated_passages, "ANCHOR_SEGMENTS", 50)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 5_000)
    monkeypatch.setattr(repeated_passages, "stored", lambda *a: tables.append(store(*a)) or tables[-1])
    got = found(repeated_passages.without_repeated_passages(df))
    windows = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if windows[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert got[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)
    held = [r.held for r in tables[0].where("shard is not null").groupBy("shard").agg(F.sum(F.length("codes") / 4).alias("held")).collect()]
    assert max(held) < 3 * 5_000 and max(held) < sum(held) / 10


def test_rows_without_an_id_or_with_a_shared_one(spark, texts):
    shared = [(None, texts[13]), (None, texts[14]), (5, texts[13]), (5, texts[1]), (5, None), (6, texts[1]), (6, texts[1]), (None, None), (None, texts[16])]
    df = spark.createDataFrame(shared, "doc_id long, text string").repartition(3)
    words = [WORD.findall(t or "") for _, t in shared]
    windows = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    left = [" ".join(x for j, x in enumerate(w) if all(windows[tuple(w[k:k + 35])] < 2 for k in range(max(0, j - 34), min(j, len(w) - 35) + 1))) for w in words]
    got = repeated_passages.without_repeated_passages(df).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for (i, _), t in zip(shared, left))

    groups = near_duplicates.near_duplicate_groups(df).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, groups)) == Counter([(None, 5), (None, None), (5, 5), (5, 5), (5, 5), (6, 5), (6, 5), (None, None), (None, None)])
    assert Counter(r.doc_id for r in near_duplicates.first_of_each_group(df).collect()) == Counter([5, 5, 5, None, None, None, None])


def test_token_files_read_back_as_plain_encoding(spark, documents, empty, texts):
    from tokenizers import Tokenizer

    file, start = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), 0
    plain, path = Tokenizer.from_file(file), new_folder(spark, "tokens")
    token_files.write_tokens(documents, path, file)
    tokens = token_files.read_tokens(spark, path).cache()
    got, sums = found(tokens), found(token_files.with_checksums(tokens))
    for i in sorted(texts):
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (got[i].start, got[i].n_tokens, got[i].ids) == (start, len(ids), ids), i
        assert sums[i].ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_tokens(empty, f"{path}-empty", file)
    assert token_files.read_tokens(spark, f"{path}-empty").count() == 0


def test_words_looked_up_apart_encode_as_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    plain, fast, r = Tokenizer.from_str(definition), token_files.WordTokenizer(definition), np.random.default_rng(6)
    # Odd strings made up for the test: letters that change length or gain marks in lower case, lone marks, ligatures, other scripts.
    signs = list("aZ9İıßẞÉéñŉǅΣςﬁ½²Ⅷ中あกะ가𝄞.,;:!?-_'\"<|>") + ["\u0301", "\u0307", "\u200d", "\u00a0", "\u1e9b\u0323", " ", " ", "\n"]
    texts = ["GEREKLİ.", "İ!", "x İ, İİ?!"] + ["".join(r.choice(signs, r.integers(1, 12))) for _ in range(4000)]
    ids, starts = fast.encode(pa.array(texts), 1)
    for k, text in enumerate(texts):
        assert ids[starts[k]:starts[k + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids + [1], (k, text)


def test_words_are_spelled_out_in_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        held = {"definition": f.read()}
    tokenizer, texts = token_files._tokenizer(held), pa.array(["some words, again. " * 500] * 1500)
    assert token_files._tokenizer(held) is tokenizer  # one for all tasks of a worker
    tracemalloc.start()
    ids, starts = tokenizer.encode(texts, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids) == starts[-1] and len(set(np.diff(starts))) == 1
    assert peak < 5 * ids.nbytes


def test_fewest_links_join_the_same_nodes():
    r = np.random.default_rng(1)
    for count in (0, 1, 5, 60, 400):
        links, group = r.integers(0, 300, (count, 2)) * 7, {}
        for a, b in links.tolist() * 300 if count < 100 else links.tolist() * 60:
            group[a] = group[b] = min(group.get(a, a), group.get(b, b))
        assert sorted(map(tuple, joined_links(links).tolist())) == sorted((n, g) for n, g in group.items() if n != g)


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    from tests.llm.conftest import prose

    made_up = {"aa": ("ka", "zi"), "bb": ("tho", "wer"), "cc": ("ñu", "çé")}
    rows = [(k, " ".join(made_up[lang][w.count("k") % 2] + w for w in prose(k, 5 + k % 60)), lang) for k in range(300) for lang in [sorted(made_up)[k % 3]]]
    rows += [(1000, None, "aa"), (1001, "12 --", "bb"), (1002, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = found(languages.predict_languages(df, languages.train_network(df.where(~languages.held_out()))))
    held = [i for i, _, _ in rows if i < 1000 and crc32(str(i).encode()) % 5 == 0]
    assert sum(got[i].lang_pred == rows[i][2] for i in held) > 0.95 * len(held)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (1000, 1001, 1002))
    assert languages.predict_languages(df, languages.train_network(empty)).where("lang_pred <> 'und'").isEmpty()


def test_leaked_items_are_found_and_others_left(spark, documents, empty, texts):
    from tests.llm.conftest import prose

    items = [(1, " ".join(texts[13].split()[80:120])), (2, " ".join(prose(77, 40))), (3, None), (4, "?!"), (5, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert leaks == {(13, 1), (14, 1), (9, 5), (10, 5)}
    assert decontamination.clean_documents(documents, benchmark).count() == len(texts) - 4
    assert decontamination.find_leaks(documents, benchmark.where("item_id = 3")).count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_scores_do_not_depend_on_how_items_are_dealt_into_indexes(spark, monkeypatch):
    from tests.llm.conftest import prose

    items = [(k, " ".join(prose(k, 8 + k))) for k in range(35)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # Texts that hold an item whole, or without some of its first words.
    texts = [(k, " ".join(prose(900 + k, 30) + t.split()[len(t.split()) * (k % 4) // 10:] + prose(950 + k, 30))) for k, t in items]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = []
    for size in (20_000, 10):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        found.append({(r.doc_id, r.item_id): r.asDict() for r in decontamination.find_leaks(df, benchmark).collect()})
        assert decontamination.clean_documents(df, benchmark).count() == len(texts) - len({i for i, _ in found[-1]})
    assert len(found[0]) > 15 and found[0].keys() == found[1].keys()
    assert all(found[1][k] == pytest.approx(v) for k, v in found[0].items())


def test_common_speech_leaks_only_as_a_whole_text(spark):
    items = spark.createDataFrame([(1, "the"), (2, "the answer is yes")], "item_id long, text string")
    texts = [(1, "The"), (2, "the cat saw the dog"), (None, "So the answer is yes, they say"), (4, "The answer is: yes!"), (None, None)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(df, items).collect()} == {(1, 1), (4, 2)}


def test_filters_judge_each_row_by_its_own_text(spark):
    """Languages here are made up for the test."""
    from tests.llm.conftest import prose

    leak = " ".join(prose(3, 40))
    rows = [(None, "12 --", None), (None, leak, "aa"), (7, leak, "aa"), (7, None, "aa"), (7, " ".join(prose(4, 40)), "aa"), (None, " ".join(prose(5, 40)), None)]
    rows += [(100 + k, " ".join(prose(100 + k, 40)), "aa") for k in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    clean = decontamination.clean_documents(df, spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == Counter((i, t) for i, t, _ in rows if t != leak)
    told = languages.recognised_documents(df)
    assert Counter((r.doc_id, r.text) for r in told.collect()) == Counter((i, t) for i, t, _ in rows if t and t != "12 --")
    assert languages.train_network(df).languages == ["aa"]  # rows without an id among others


def test_pruned_search_scores_as_all_items_would(spark):
    from tests.llm.conftest import prose

    items = [(k, " ".join(prose(k, 12))) for k in range(200)]
    known = decontamination.count_words(spark.createDataFrame(items, "item_id long, text string").select(F.lower("text").alias("text")))
    index = decontamination.ItemIndex(items, known)
    for k in range(20):
        query = np.unique(np.concatenate([index.words[k], index.words[k + 1][:6]]))
        place = np.searchsorted(index.terms, query)
        scores = sum(np.bincount(index.items[index.first[t]:index.first[t + 1]], index.weights[index.first[t]:index.first[t + 1]], 200) for t in place)
        got = dict(index.search(query, 0.3))
        assert set(got) == set(np.flatnonzero(scores >= 0.3)) and all(abs(scores[i] - s) < 1e-9 for i, s in got.items())


def test_secrets_and_look_alikes(spark, empty):
    """Keys and digests here are made up for the test."""
    digest = [sha256(str(k).encode()).hexdigest() for k in range(400)]
    labelled = [("x password=", d[:20], " y", True) for d in digest[:200]] + [("x commit ", d[:40], " y", False) for d in digest[200:]]
    findings = spark.createDataFrame(labelled + [(None, None, None, True)], "before string, candidate string, after string, is_secret boolean")
    judge = secrets.train_judge(findings)
    texts = [(1, "été password=" + digest[5][30:50] + " end"), (2, "see commit " + digest[6][10:50]), (3, None), (4, "word " * 50)]
    got = found(secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), judge))
    assert {i: (r.start, r.length, r.is_secret) for i, r in got.items()} == {1: (13, 20, True), 2: (11, 40, False)}
    assert secrets.find_secrets(empty, judge).count() == 0


def test_values_after_a_secret_word_are_judged_whatever_they_hold(spark):
    """Passwords here are made up for the test."""
    digest = [sha256(str(k).encode()).hexdigest() for k in range(200)]
    labelled = [("x password=", f"{d[:3]}!{d[3:5].upper()}${d[5:8]}", " y", True) for d in digest] + [("x key: ", "kalomire"[k % 4:], " y", False) for k in range(200)]
    judge = secrets.train_judge(spark.createDataFrame(labelled, "before string, candidate string, after string, is_secret boolean"))
    values = {1: ("été password=", "Xk9!r$2vQ", ", end"), 2: ('{"db_password" : "', "tá lo mi", '"}'), 3: ("TOKEN: ", "kalomirelokami", "\nend"), 4: ("pwd=", "a1", "")}
    texts = [(i, "".join(v)) for i, v in values.items()] + [(5, "password:"), (6, "plain: text = word")]
    got = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), judge).collect()
    assert {(r.doc_id, r.start, r.length) for r in got} == {(i, len(b), len(v)) for i, (b, v, _) in values.items()}
    assert found(spark.createDataFrame(got))[1].is_secret
