"""Hard negatives against a brute-force search over all rows."""

import numpy as np
import pytest

from canicula.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def expected(rows, every=100):
    whole = {}
    for i, v, label, _ in rows:
        if i is None or label is None or v is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        held = (label, [int(np.floor(256 * float(np.float32(x)))) for x in v])
        whole[i] = min(whole.get(i, held), held)
    out = set()
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a and len(w) == len(v))
        for minus, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
            out |= {(a, p, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fits[:10], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    made = []
    for i in range(1500):
        v = centres[i % 6] + random.normal(size=8) * (0.2 if i % 3 else 0.8)
        made.append((i * 4, (v / np.linalg.norm(v)).astype(np.float32).tolist(), int(random.integers(0, 4)), 7))
    made += [(10_000 + i, made[0][1], i % 2, 7) for i in range(60)]  # ties
    made += [made[25], made[100], (100, made[3][1], 2, 7)]  # repeated rows, and an id with two vectors
    made += [(20_000, None, 1, 7), (20_100, [1.0, None], 1, 7), (20_200, [float("nan")] * 8, 1, 7), (20_300, made[0][1], None, 7), (None, made[0][1], 1, 7),
             (20_400, [0.5, 0.5], 1, 7), (20_401, [0.5, 0.25], 1, 7), (20_402, [0.25, 0.25], 2, 7), (20_500, [0.0] * 8, 1, 7), (20_600, [], 1, 7), (20_601, [], 1, 7)]
    return made


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch, small):
    if small:  # many shards, slices, blocks, clusters and steps
        for name, value in dict(SHARD_ROWS=300, SLICE_ROWS=9, CLUSTER_ROWS=3, FIRST_STEP=8, LAST_STEP=32).items():
            monkeypatch.setattr(hard_negatives, name, value)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mined_negatives(table)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_lists_end_early_and_lose_nothing():
    random = np.random.default_rng(2)
    lengths = np.exp(random.normal(size=20_000) * 2)[:, None]
    vectors = np.floor(random.normal(size=(20_000, 6)) * lengths * 50)
    anchor = np.floor(np.array([[90.0, 5, 3, 1, 0, 0], [95.0, 1, 4, 0, 2, 0]]))
    ids, labels = np.arange(20_000), np.zeros(20_000, np.int64)
    chunk = hard_negatives.Chunk(np.array([-1, -2]), np.zeros(2, np.int64), anchor, np.full((2, 1), -np.inf), np.full((2, 1), np.inf), 5)
    _, centres = hard_negatives.cluster_directions(anchor)
    size = np.linalg.norm(vectors, axis=1)
    width = hard_negatives.angles(anchor, chunk.lengths, centres[0]).max()
    bounds = size * (np.cos(np.maximum(hard_negatives.angles(vectors, size, centres[0]) - width, 0)) + hard_negatives.ROUNDING)
    order = np.argsort(-bounds)
    seen = vectors.copy()
    seen[order[5_000:]] = np.nan  # never reached, so never scored
    chunk.walk(bounds[order], order, ids, labels, seen, True)
    for k in range(2):
        assert set(chunk.found[chunk.lists == k]) == set(np.argsort(-(vectors @ anchor[k]), kind="stable")[:5])


def test_an_empty_table_has_no_negatives(spark):
    assert hard_negatives.mined_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
