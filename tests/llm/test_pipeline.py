"""The whole pipeline on a small corpus made up for the test."""

import corpus_pipeline
from tests.llm.conftest import prose


def write(spark, folder, documents, items):
    extra = "round string, _size int, _row int"
    spark.createDataFrame([(*d, None, 1, 2) for d in documents], f"doc_id long, text string, lang string, source string, n_chars long, {extra}") \
        .repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_keeps_clean_texts_and_drops_the_rest(spark, tmp_path):
    clean = {k: " ".join(prose(k, 600)) for k in range(40)}
    leak, copy = " ".join(prose(500, 60)), clean[3] + " end"
    texts = [*clean.items(), (None, " ".join(prose(600, 600))), (7, " ".join(prose(601, 600))), (50, copy), (51, leak), (None, leak), (52, None), (None, "12 --")]
    rows = [(i, t, "aa", f"s{(i or 0) % 2}", len(t or "")) for i, t in texts]
    result = corpus_pipeline.run(spark, write(spark, tmp_path, rows, [(1, leak)])).collect()
    words = {w for r in result for w in [(r.doc_id, r.text)]}
    assert not {50, 51, 52} & {i for i, _ in words} and not any(leak in t for _, t in words)
    # Ids may be null or shared: each text is a document of its own, taken in whole blocks.
    known = [(i, set(t.split())) for i, t in texts if t]
    assert all(any(i == j and set(t.split()) <= w for j, w in known) for i, t in words)
    assert {i for i, _ in words} >= {None, 7} and len({i for i, _ in words}) > 30
    places = {(r.shard, r.slot) for r in result}
    assert len(places) == len(result) and all(s == 0 or (p, s - 1) in places for p, s in places)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
