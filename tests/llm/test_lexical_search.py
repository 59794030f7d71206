"""Ranked search against a plain version of its formula; all texts are made up for the tests."""
import math
import random
import re
from collections import Counter

import pytest

from recontab.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, top):
    bags = [(k, Counter(_terms(t))) for k, t in docs]
    count, length = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    wanted = {}
    for k, t in items:
        wanted.setdefault(k, set()).update(_terms(t))
    out = []
    for item, terms in wanted.items():
        scored = []
        for k, bag in bags:
            if k is None:
                continue
            m = 50 + 50 * sum(bag.values()) * count // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in terms if t in bag)
            if score > 0:
                scored.append((-score, k))
        out += [(item, r, k, -s) for r, (s, k) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rnd = random.Random(4)
    words = [rnd.choice(["Ab", "b2", "Éa", "日本", "x"]) + str(k) for k in range(60)]
    prose = [rnd.choice(" ,\n").join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(150)]
    rows = [*prose, *prose[:20] * 3, *["same text " + words[3]] * 30, None, "", "--", "İ K", "ab0 " * 900]
    return [(k * 7 % 1009, t) for k, t in enumerate(rows)] + [(None, words[3])], [
        (k, " ".join(rnd.choices(words, k=6)) + "!") for k in range(12)] + [(3, words[3]), (20, None), (21, "unknown"), (None, words[3])]


def _frames(spark, docs):
    return (spark.createDataFrame([(k, t, 1) for k, t in docs[0]], "doc_id int, text string, rank int").repartition(5),
            spark.createDataFrame(docs[1], "item_id int, text string"))


@pytest.mark.parametrize("limits", [{}, {"BLOCK_TERMS": 20, "CELLS": 30, "SLICE_BYTES": 16}])
def test_ranking_follows_the_formula(spark, docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    got = search.search(*_frames(spark, docs), top=9)
    assert sorted(map(tuple, got.collect())) == _plain(docs[0], [i for i in docs[1] if i[0] is not None], 9)


def test_empty_tables(spark, docs):
    some, items = _frames(spark, docs)
    assert search.search(some.limit(0), items).isEmpty() and search.search(some, items.limit(0)).isEmpty()
