"""Quality counts against a plain version of each rule; all texts are made up for the tests."""
import random
import re
from collections import Counter

import pytest

from recontab.llm import quality_rules as rules


def _texts():
    rnd = random.Random(9)
    some = ["a", "B", "the", "of", "x#", "é😀", "|", "<b>", " ", "..."]
    mixed = ["".join(rnd.choice(some) + rnd.choice(" \t\n\r\x0b\x0c ") for _ in range(rnd.randint(1, 90))) for _ in range(60)]
    wide = [" ".join(f"w{rnd.randrange(40)}" for _ in range(3000)), "q r " * 700]
    return [None, "", " \n ", "one", "a b c", "a b c a b c", "a a a a", "a a a", *mixed, *wide]


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = Counter(runs)
    repeated = {k + j for k, r in enumerate(runs) if seen[r] > 1 for j in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_stop_words": sum(w.lower() in rules.STOP_WORDS for w in words), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_cut_lines": sum(bool(re.search(r"(\.\.\.|…)[\x20\x09-\x0D]*\Z", x)) for x in lines), "n_repeat_words": len(repeated)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, True, -1) for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], "doc_id int, text string, kept boolean, n_words int")


def test_counts_and_verdicts_follow_the_rules(docs):
    table = (rules.Rule("long", "n_words", high=100), rules.Rule("symbols", "n_symbols", "n_words", low=10, high=60))
    base = (rules.Rule("short", "n_words", low=3),)
    got = rules.judge(docs, table, base).collect()
    assert len(got) == docs.count()
    for r in got:
        want = _plain(r["text"])
        assert {k: r[k] for k in want} == want
        failed = [name for name, fails in {
            "short": want["n_words"] < 3, "long": want["n_words"] > 100,
            "symbols": not 10 * want["n_words"] <= 100 * want["n_symbols"] <= 60 * want["n_words"]}.items() if fails]
        assert (r["failed"], r["base_failed"], r["kept"]) == (failed, "short" in failed, not failed)


def test_prose_stays_and_junk_goes(spark):
    rnd = random.Random(2)
    prose = "\n".join(" ".join(rnd.choice(["the", "of", f"river{rnd.randrange(500)}", f"hill{rnd.randrange(500)}"]) for _ in range(30)) for _ in range(4))
    junk = {"symbols": prose.replace(" ", "*** "), "repeated_passages": "buy it now " * 60, "stop_words": prose.replace("the", "thx").replace("of", "ox"),
            "repeated_lines": "\n".join([prose, *["All rights are ours."] * 9]), "too_short": "The end of it."}
    rows = spark.createDataFrame([("prose", prose), *junk.items()], "doc_id string, text string")
    got = {r["doc_id"]: r for r in rules.judge(rows).collect()}
    assert got["prose"]["kept"] and all(k in got[k]["failed"] and not got[k]["kept"] for k in junk)
    assert rules.judge(rows.limit(0)).isEmpty()


def test_nothing_but_native_expressions(docs):
    plan = rules.judge(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
