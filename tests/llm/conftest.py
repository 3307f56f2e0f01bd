"""A small corpus made up for the tests: ordinary prose-like texts, copies, near copies,
a shared passage, a text that repeats itself, a very long one, nulls and blanks."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice(["ka", "lo", "mi", "Re", "su", "tá"]) for _ in range(r.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base, passage = prose(1, 300), prose(2, 60)
    near = base[:150] + ["changed"] + base[151:]
    far = [w if k % 20 else "other" for k, w in enumerate(base)]
    out = {1: " ".join(base), 2: " ".join(base), 3: "\n".join(near), 4: " ".join(near[:-3]), 5: " ".join(far), 6: None, 7: "", 8: " \t\n ",
           9: "one", 10: "ONE", 11: "a b c d", 12: "a b c d e", 13: " ".join(prose(3, 80) + passage), 14: " ".join(passage + prose(4, 8)),
           15: "again " * 90, 16: " ".join(prose(5, 20_000)), 17: "été\x0bnaïve\x1cx ?!... <|endoftext|> A1", 18: "12 34 !!"}
    for k in range(40):  # small sets that differ by a word or two
        words = prose(100 + k // 4, 9 + k // 4)
        out[100 + k] = " ".join(words[k % 2:len(words) - k % 3])
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "ab"[i % 2], None if i == 9 else f"s{i % 3}", len(t or ""), "kept") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
