"""Toxicity scores: features against a plain version, and accuracy on texts not learned from."""

import os

import numpy as np
from pyspark.sql import functions as F

from canicula.llm import toxicity


def groups(texts):
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def test_texts_share_features_as_they_share_sequences():
    texts = ["Abcde", "abcdE fgh", "", "xyz", "ÉTÉ été", "été\tété", "abcd abcd abcd abcd", "𝄞𝄞𝄞𝄞𝄞", "the abcd"]
    text, bucket = toxicity.features(*groups(texts), np.ones(toxicity.BUCKETS, dtype=bool))
    got = [set(bucket[text == k]) for k in range(len(texts))]
    plain = [{t[i:i + n] for n in (4, 5) for i in range(len(t) - n + 1)} for t in (s.lower().replace("\t", " ") for s in texts)]
    for a, b in ((a, b) for a in range(len(texts)) for b in range(len(texts))):
        assert len(got[a]) == len(plain[a]) and len(got[a] & got[b]) == len(plain[a] & plain[b]), (texts[a], texts[b])
    assert len(text) == len(set(zip(text, bucket)))


def test_ratios_follow_the_share_of_texts(spark):
    rows = [(1, "zebra")] * 30 + [(1, "other")] * 10 + [(0, "other")] * 60 + [(0, None)] * 20
    ratios = toxicity.log_count_ratios(spark.createDataFrame(rows, "toxic long, text string")).toPandas()
    (_, zebra), (_, other) = (toxicity.features(*groups([t]), np.ones(toxicity.BUCKETS, dtype=bool)) for t in ("zebra", "other"))
    assert set(ratios.bucket) == set(zebra) and not set(ratios.bucket) & set(other)
    share = 40 / 120
    assert np.allclose(ratios.ratio, np.log((30 + share) / 40) - np.log((1 - share) / 80))


def test_odd_rows_are_scored(spark, documents, empty):
    # The labels are made up for the test.
    labels = spark.createDataFrame([(k, k % 2) for k in range(100, 140)] + [(None, 1), (101, 0), (5, None)], "doc_id long, toxic int")
    classifier = toxicity.train_classifier(toxicity.labelled_sample(documents, labels))
    rows = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(None, "no id"), (1, None)], "doc_id long, text string"))
    scores = toxicity.score_texts(rows, classifier).collect()
    assert len(scores) == rows.count() and all(0 <= r.score <= 1 for r in scores)
    nothing = toxicity.train_classifier(toxicity.labelled_sample(documents, labels.limit(0)))
    assert {r.score for r in toxicity.score_texts(documents, nothing).collect()} == {0.5}
    assert toxicity.score_texts(empty, classifier).count() == 0


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    known = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    toxic, clean = (known.where(F.col("toxic") == k).select(F.avg("predicted")).first()[0] for k in (1, 0))
    assert toxic > 0.8 and clean < 0.01  # a few labels are wrong by chance
