"""Keeping documents by simple rules on their words, symbols and lines.

A table of thresholds is compiled into one projection of native expressions.  Each
rule bounds a count, or one count in percent of another, in whole numbers, so that
no result depends on rounding.
"""
from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3  # words of a passage that counts as repeated

# Frequent short words of English, German, French and Spanish, lower-cased.
STOP_WORDS = tuple(
    "the of and to a in is that it for was on with as be by this are at from "
    "die der und den von das zu sich mit auf des für nicht ist dem im eine ein "
    "de la le et en les un du une que est pour dans qui par au sur pas avec "
    "el y los las se del por con no para su una al es lo".split())


@dataclass(frozen=True)
class Rule:
    """``count``, or ``count`` in percent of ``per``, is at least ``low`` and at most ``high``."""

    name: str
    count: str
    per: str | None = None
    low: int | None = None
    high: int | None = None

    def fails(self) -> Column:
        value, unit = F.col(self.count), F.lit(1)
        if self.per:
            value, unit = value * 100, F.col(self.per)
        tests = [value < self.low * unit] if self.low is not None else []
        if self.high is not None:
            tests.append(value > self.high * unit)
        return reduce(Column.__or__, tests, F.lit(False))


BASE = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_passages", "n_repeat_words", "n_words", high=50),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", low=300, high=1000),
    Rule("symbols", "n_symbols", "n_words", high=10),
    Rule("stop_words", "n_stop_words", "n_words", low=5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=50),
    Rule("cut_off_lines", "n_cut_lines", "n_lines", high=50),
)


def _windows(hashes: Column, high: Column) -> Column:
    """Sorted hashes of all windows of ``WINDOW`` words, each with its place in the low bits."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
    return F.sort_array(F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW)))
                                    .bitwiseAND(high).bitwiseOR(i.cast("bigint"))))


def _repeated(windows: Column, hashes: Column, high: Column) -> Column:
    """Ascending places of the windows that occur more than once.

    Sorting has brought windows together whose hashes agree in the high bits; of these
    few, all words are compared.
    """
    def agree(a: Column, b: Column) -> Column:
        one, other = (F.get(windows, k).bitwiseAND(F.bitwise_not(high)).cast("int") for k in (a, b))
        same = F.get(windows, a).bitwiseXOR(F.get(windows, b)).bitwiseAND(high) == 0
        return reduce(Column.__and__, (F.get(hashes, one + k) == F.get(hashes, other + k) for k in range(WINDOW)), same)

    found = F.filter(windows, lambda x, k: agree(k, k + 1) | agree(k, k - 1))
    return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.bitwise_not(high)).cast("int")))


def _covered(places: Column) -> Column:
    """Number of words in the windows at these places."""
    upto_next = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
    return F.aggregate(upto_next, F.lit(0).cast("bigint"), lambda a, b: a + b)


def measure(docs: DataFrame, text_col: str = "text", stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Add the counts that rules may use to the rows of ``docs``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_stop_words``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier one;
    ``n_cut_lines``, those ending in an ellipsis; ``n_repeat_words``, words in passages
    of three words that occur more than once.  A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = docs.select("*", F.filter(F.split(text, f"[{WHITE}]+"), lambda w: w != "").alias("_words"),
                      F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(WHITE)) != "").alias("_lines"))
    low_bits = F.repeat(F.lit("1"), F.length(F.bin(F.size("_words"))))  # enough to count all words
    hashed = cut.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
                        F.bitwise_not(F.conv(low_bits, 2, 10).cast("bigint")).alias("_high"))
    sorted_windows = hashed.select("*", _windows(F.col("_hashes"), F.col("_high")).alias("_windows"))
    found = sorted_windows.select("*", _repeated(F.col("_windows"), F.col("_hashes"), F.col("_high")).alias("_places"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*stop_words))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_cut_lines": F.size(F.filter("_lines", lambda x: F.rtrim(x, F.lit(WHITE)).rlike("(?:\\.\\.\\.|…)\\z"))),
        "n_repeat_words": _covered(F.col("_places")),
    }
    return found.select(*docs.columns, *(c.cast("bigint").alias(name) for name, c in counts.items()))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE, text_col: str = "text",
          stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Add the counts of ``measure``, ``base_failed``, ``failed`` and ``kept`` to the rows of ``docs``.

    ``failed`` lists the rules of both tables that a document fails; it is kept if there
    are none.  Null and empty texts have no words, which is too short.  Repeated rows are
    judged alike, an empty table gives an empty result, and columns of ``docs`` with the
    name of an added one are replaced.
    """
    added = {"n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_cut_lines", "n_repeat_words",
             "base_failed", "failed", "kept"}
    measured = measure(docs.drop(*added - {text_col}), text_col, stop_words)
    failed = F.array_compact(F.array(*(F.when(r.fails(), r.name) for r in (*base, *rules))))
    base_failed = reduce(Column.__or__, (r.fails() for r in base), F.lit(False))
    return measured.select("*", base_failed.alias("base_failed"), failed.alias("failed"), (F.size(failed) == 0).alias("kept"))
