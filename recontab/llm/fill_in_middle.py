"""Documents rearranged so that a model learns to fill in their middle.

A text is cut into units, such as lines, and at two of their borders into prefix,
middle and suffix.  The middle moves to the end, behind markers that say which part
is which.  A single match of the repeated unit against the whole text keeps the end
of every repetition, which gives the number of units and both cuts.
"""
from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_columns

LINES = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
UNITS_AT_ONCE = 1_000_000  # repetitions that one match may keep; its memory grows with them


@dataclass(frozen=True)
class Choices:
    """How texts are rearranged: ``rate`` percent of them, ``spm`` percent of these with
    the suffix first.  ``seed`` and the id of a document decide its cuts and its form."""

    unit: str = LINES
    seed: int = 7
    rate: int = 100
    spm: int = 50


def unit_pattern(unit: str):
    """The repeated unit, compiled with the ``regex`` library, which keeps every repetition."""
    import regex

    return regex.compile(f"({unit}){{0,{UNITS_AT_ONCE}}}+")


def unit_ends(pattern, text: str) -> list[int]:
    """Where each unit of ``text`` ends."""
    match = pattern.fullmatch(text)
    if match:
        return match.ends(1)
    ends = [0]  # more units than one match keeps: go on from the last one
    while ends[-1] < len(text):
        more = pattern.match(text, ends[-1]).ends(1)
        if not more or more[-1] == ends[-1]:
            raise ValueError("the units do not cover the text")
        ends += more
    return ends[1:]


def rearrange(text: str, ends: list[int], key: str, choices: Choices) -> tuple[str, int | None, int | None, str]:
    """Form, length of prefix and middle (None if plain) and the rearranged text."""
    digest = hashlib.sha256(f"{choices.seed}:{key}".encode()).digest()
    one, two, whether, which = (int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4))
    if not text or whether % 100 >= choices.rate or any(m in text for m in MARKERS):
        return "plain", None, None, text
    borders = sorted((one % (len(ends) + 1), two % (len(ends) + 1)))
    first, second = (ends[k - 1] if k else 0 for k in borders)
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if which % 100 < choices.spm:
        return "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, choices: Choices = Choices(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange every whole text.

    Returns id, ``n`` (units of the text), ``form`` (``psm``: prefix, suffix, middle;
    ``spm``: suffix, prefix, middle; ``plain``: as it was), ``prefix_chars``,
    ``middle_chars`` and ``output``.  Ids are integers.  A null text is read as empty;
    empty texts and those that hold a marker stay plain.  Repeated rows come out alike;
    documents without an id share their choices.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    def start():
        pattern = unit_pattern(choices.unit)

        def step(keys, texts):
            found = []
            for key, text in zip(keys, texts):
                text = text or ""
                ends = unit_ends(pattern, text)
                found.append((key, len(ends), *rearrange(text, ends, "" if key is None else str(key), choices)))
            return dict(zip(("key", "n", "form", "prefix_chars", "middle_chars", "output"), zip(*found)))
        return step

    columns = docs.select(F.col(id_col).cast("bigint"), text_col)
    got = map_columns(columns, "key bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string", start)
    return got.withColumnRenamed("key", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(MARKERS), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
