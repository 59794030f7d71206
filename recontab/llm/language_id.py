"""Language of whole texts, with the spans of mixed ones.

A model holds, for each language, log probabilities of the character n-grams of
its words, and the scripts that its words are written in.  A word's script
narrows its candidates; its n-grams score them.  Viterbi's algorithm then labels
the words of a text, where each change of language costs a fixed penalty, so that
single foreign-looking words do not break up a span.  The language with the most
letters is the text's.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import Remembered, keep_texts, map_columns, pieces

GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 17
UNKNOWN = "und"
SWITCH_PENALTY = 12.0  # natural log
OTHER_SCRIPT = -50.0

# First code point of ranges of letters, and the script each range belongs to.
SCRIPTS = [
    (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
    (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"),
    (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFE0, "other"),
    (0x20000, "Han"), (0x32000, "other"),
]
_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_OF = np.array([_NAMES.index(name) for _, name in SCRIPTS])
_NO_LETTER = regex.compile(r"[^\p{L}\p{M}]+|(?<![\p{L}\p{M}])\p{M}+")  # marks belong to the letter before them


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, the word of each, and the script of each word."""
    text = "".join(f" {w} " for w in words)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype("u8")
    sizes = np.fromiter(map(len, words), "i8", len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    script = _SCRIPT_OF[np.searchsorted(_STARTS, codes[first + 1], "right") - 1]
    grams, owners = [], []
    key = np.zeros(len(codes), "u8")
    for n in range(1, max(GRAMS) + 1):
        size = len(codes) - n + 1
        key = key[:size] * np.uint64(1_000_003) + codes[n - 1:] + np.uint64(n)
        if n in GRAMS:
            inside = word[:size] == word[n - 1:]
            mixed = key[inside] * np.uint64(0x9E3779B97F4A7C15)
            grams.append((mixed >> np.uint64(64 - 17)).astype("i8"))
            owners.append(word[:size][inside])
    return np.concatenate(grams), np.concatenate(owners), script


def _words(text: str | None) -> list[str]:
    """Lower-case words of letters."""
    return _NO_LETTER.sub(" ", text.lower()).split() if text else []


@dataclass
class Model:
    """``scores[gram, language]``: log probabilities; ``scripts[script, language]``: 0 or a penalty."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def fit(labelled: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> Model:
    """Fit a model on about ``per_language`` whole documents of each language.

    The sample is drawn by a hash of the id; languages with fewer documents are
    taken whole.  Rows without a language or a text are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0), "f4"), np.zeros((len(_NAMES), 0), "f4"))
    languages = sorted(sizes)
    part = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(1e6 * per_language / sizes[lang]) + 1)])
    sample = rows.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < part[F.col(lang_col)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole):
                texts: dict[str, list[str]] = {}
                for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                    texts.setdefault(lang, []).extend(_words(text))
                for lang, words in texts.items():
                    if not words:
                        continue
                    grams, _, script = _grams(words)
                    n = np.concatenate([np.bincount(grams, minlength=BUCKETS),
                                        np.bincount(script, minlength=len(_NAMES))])
                    seen = np.flatnonzero(n)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen, "n": n[seen]})

    counts = (sample.select(lang_col, text_col).mapInArrow(count, "lang string, bucket bigint, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())  # bounded by BUCKETS a language
    table = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    of = {lang: k for k, lang in enumerate(languages)}
    table[counts["bucket"].to_numpy(), [of[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    usual = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    usual |= ~usual.any(axis=1, keepdims=True)  # a script of no language tells nothing
    return Model(languages, np.log(grams / grams.sum(axis=0)).astype("f4"),
                 np.where(usual, 0, OTHER_SCRIPT).astype("f4"))


class Labeller:
    """Labels the words of texts with one model."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.place = Remembered()
        self.scores = np.zeros((0, len(self.model.languages)), "f4")
        self.letters = np.zeros(0, "i8")

    def _learn(self, words: set[str]) -> None:
        if self.place.make_room():
            self._forget()
        new = list(words.difference(self.place))
        found, letters = [self.scores], [self.letters]
        for at in range(0, len(new), 50_000):
            some = [_NO_LETTER.sub(" ", w).strip() for w in new[at:at + 50_000]]
            grams, owner, script = _grams(some)
            scores = np.stack([np.bincount(owner, self.model.scores[grams, k], len(some))
                               for k in range(len(self.model.languages))], axis=1)
            # each letter lies in several n-grams: they are no independent evidence
            scores = scores / len(GRAMS) + self.model.scripts[script]
            n = np.fromiter((len(w) - w.count(" ") for w in some), "i8", len(some))
            found.append(np.where(n[:, None] > 0, scores, 0).astype("f4"))
            letters.append(n)
        self.place.learn(dict(zip(new, range(len(self.place), len(self.place) + len(new)))), value_bytes=8 + 4 * self.scores.shape[1])
        self.scores, self.letters = np.concatenate(found), np.concatenate(letters)

    def label(self, texts: list[str | None],
              penalty: float = SWITCH_PENALTY) -> list[tuple[list[str], np.ndarray, np.ndarray]]:
        """The words of each text, the number of the language of each word, and its letters."""
        cut = [(t or "").lower().split() for t in texts]
        words: set[str] = set()
        for c in cut:
            words.update(c)
        self._learn(words)
        sizes = np.fromiter(map(len, cut), "i8", len(cut))
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        place = np.fromiter(map(self.place.__getitem__, chain.from_iterable(cut)), "i8", int(sizes.sum()))
        scores = self.scores[place]
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
        labels = np.zeros(len(place), "i4")
        stays = np.zeros(scores.shape, bool)  # whether the best way to a label comes from the same label
        best = np.zeros(len(place), "i4")  # else it comes from the best label of the word before
        total = np.zeros((len(cut), scores.shape[1]), "f4")
        for t, n in enumerate(active):  # one step for the t-th words of all texts that have one
            at = starts[:n] + t
            now = total[:n]
            top = now.max(axis=1, keepdims=True)
            best[at] = now.argmax(axis=1)
            stays[at] = now >= top - penalty
            total[:n] = np.maximum(now, top - penalty) - top + scores[at]
        label = total.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at, now = starts[:n] + t, label[:n]
            labels[at] = now
            label[:n] = np.where(stays[at, now], now, best[at])
        letters = self.letters[place]
        ends = np.cumsum(sizes)
        return [(c, labels[e - s:e], letters[e - s:e]) for c, s, e in zip(cut, sizes, ends)]


    def judge(self, texts: list[str | None]) -> list[tuple[str, float, int]]:
        """The main language of each text, its share of the letters, and the number of spans."""
        languages, out = self.model.languages, []
        for _, labels, sizes in self.label(texts) if languages else [([], None, np.zeros(0))] * len(texts):
            if sizes.any():
                letters = np.bincount(labels, sizes, len(languages))
                out.append((languages[int(letters.argmax())], float(letters.max() / letters.sum()),
                            1 + int(np.count_nonzero(np.diff(labels)))))
            else:
                out.append((UNKNOWN, 0.0, 0))
        return out


def spans(words: list[str], labels: np.ndarray, languages: list[str]) -> list[tuple[str, int, int]]:
    """Spans of equal labels: language, first word, word behind the last."""
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(words)]
    return [(languages[labels[a]], a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: id, ``lang_pred``, ``score`` and ``n_spans``.

    ``score`` is the share of the text's letters in that language.  A text that is
    null or has no letter is ``und`` with score 0; so is every text if the model
    knows no language.  Repeated rows are judged each; other columns are ignored.
    """
    id_type = dict(docs.dtypes)[id_col]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        labeller = Labeller(sent.value)

        def step(keys, texts):
            found = labeller.judge(texts)
            return {id_col: keys, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                    "n_spans": [f[2] for f in found]}
        return step

    return map_columns(docs.select(id_col, text_col),
                       f"`{id_col}` {id_type}, lang_pred string, score double, n_spans bigint", start)


def keep_identified(docs: DataFrame, model: Model, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents with a language that holds at least ``least`` of their letters.

    Texts that are null or have no letter go.  All columns stay as they are.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        labeller = Labeller(sent.value)
        return lambda texts: [lang != UNKNOWN and share >= least for lang, share, _ in labeller.judge(texts)]

    return keep_texts(docs, text_col, start)
