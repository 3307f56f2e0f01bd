"""Rearranged texts against a plain version that cuts lists of units."""

import re
from hashlib import sha256

import numpy as np

from canicula.llm.fill_in_middle import UnitSkipList, fill_in_middle, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    a, b, c = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_skip_list_leads_from_every_rank_to_its_code_point():
    for count in (0, 1, 15, 16, 17, 300, 4097):
        sizes = np.random.default_rng(count).integers(1, 9, count)
        before = np.append(0, np.cumsum(sizes))
        units = UnitSkipList(sizes)
        ranks = range(count + 1) if count < 400 else (0, 1, 255, 256, 257, 4095, 4096, 4097)
        assert [units.code_points_before(r) for r in ranks] == [before[r] for r in ranks]


def test_rearranged_texts_equal_plain_cuts(spark, texts):
    # Made up for the test: marks inside texts, and pieces of marks where parts may meet.
    odd = ["<P> taken", "a <S>", "x <M", "< P> <", "<", "P> S> M>", "  lead", "trail \n", "é ß 𝄞𝄞 𝄞", "a\x1cb\x85 c"]
    rows = [(i, t) for i, t in texts.items()] + [(1000 + k, odd[k % len(odd)]) for k in range(200)] + [(None, "no id here"), (1, "shared id"), (1, "shared id")]
    table = spark.createDataFrame([(i, t, "old", 5) for i, t in rows], "doc_id long, text string, Form string, _parts2 int").repartition(3)
    result = fill_in_middle(table)
    assert result.columns == ["doc_id", "text", "_parts2", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = result.withColumn("restored", restored_text(result.output, result.form)).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.restored == (r.text or "")


def test_an_empty_table_stays_empty(empty):
    assert fill_in_middle(empty).count() == 0
