"""Rearranged texts against a plain version of the rule; all texts are made up for the tests."""
import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recontab.llm import fill_in_middle as fim

TEXTS = [None, "", "\n", "a", "a\n", "\n\n\n", "one\ntwo\nthree", "é😀\r\n\x85 b\nc\n", "has <S> inside\nx", "<\nP>\n<P\nS>",
         "line\n" * 5000, "x" * 30000, *(f"{k}\n\n{k} words\nend" for k in range(40))]


def _plain(key, text, rate=100, spm=50, seed=7):
    ends = [m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", text)]
    h = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return key, len(ends), "plain", None, None, text
    a, b = sorted([0, *ends][h % (len(ends) + 1)] for h in (h1, h2))
    p, m, s = text[:a], text[a:b], text[b:]
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < spm else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return key, len(ends), form, len(p), len(m), out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "n", "f") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], "doc_id int, text string, n string, form string")


@pytest.mark.parametrize("choices", [{}, {"rate": 40, "spm": 90, "seed": 3}])
def test_rearranged_texts_follow_the_rule_and_can_be_restored(docs, choices):
    got = fim.fill_in_middle(docs, fim.Choices(**choices))
    want = Counter(_plain(k, t or "", **choices) for k, t in [*enumerate(TEXTS), (6, TEXTS[6])])
    assert Counter(map(tuple, got.collect())) == want
    back = got.select("doc_id", fim.restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert all(r["text"] == (TEXTS[r["doc_id"]] or "") for r in back)


def test_units_beyond_one_match_and_units_that_do_not_fit(monkeypatch):
    monkeypatch.setattr(fim, "UNITS_AT_ONCE", 3)
    assert fim.unit_ends(fim.unit_pattern(fim.LINES), "a\n" * 10) == list(range(2, 21, 2))
    with pytest.raises(ValueError):
        fim.unit_ends(fim.unit_pattern("a"), "aaaab")


def test_missing_ids_and_empty_tables(spark, docs):
    got = fim.fill_in_middle(spark.createDataFrame([(None, "a\nb\n")], docs.select("doc_id", "text").schema)).first()
    assert tuple(got) == (None, *_plain("", "a\nb\n")[1:])
    assert fim.fill_in_middle(docs.limit(0)).isEmpty()
