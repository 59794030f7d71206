"""Exact token counts at every prefix of a text.

The counts are those of a sentencepiece BPE model with byte fallback whose
normaliser keeps the text as it is.  One pass of dynamic programming finds, for
each prefix of a word, the last token of its encoding: the only piece that ends
there and may follow the last token of the shorter prefix before it.  A pair may
stand side by side if encoding the two together gives the two again.  The counts
of all prefixes answer how long a text is in tokens and where a budget ends,
without encoding anything twice.
"""
from __future__ import annotations

import re
from array import array
from itertools import accumulate
from operator import itemgetter

import sentencepiece
from pyspark.sql import DataFrame

from .batches import Remembered, map_columns

SPACE = "▁"  # stands for a space in the pieces
# A task forgets the words it remembers when it holds more than this.
REMEMBERED_PAIRS = 1_000_000  # of pieces, which are short
_WORD = re.compile(" +[^ ]*")


class PrefixCounter:
    """Token counts at the prefixes of words, for one model."""

    def __init__(self, model: bytes) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = [i for i in range(len(pieces)) if not (
            pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        self.score = {pieces.id_to_piece(i).replace(SPACE, " "): pieces.get_score(i) for i in known}
        self.longest = max(map(len, self.score))
        self.alone: dict[str, bool] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = Remembered()  # tokens of every prefix of a word

    def _merged(self, text: str) -> list[str]:
        """Encode a short string by joining its best pair again and again."""
        parts, score = list(text), self.score
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                s = score.get(parts[k] + parts[k + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, k
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def learn(self, words: set[str]) -> None:
        """Find the number of tokens of every prefix of each new word.

        Words are taken in sorted order, so that a word goes on from the prefix
        that it shares with the one before it.
        """
        score, longest, alone, pairs = self.score, self.longest, self.alone, self.pairs
        self.words.make_room()
        if len(pairs) > REMEMBERED_PAIRS:
            pairs.clear()
        last, counts, previous, found = [""], [0], "", {}
        for key in sorted(words.difference(self.words)):
            word = " " + key
            shared = 0
            for x, y in zip(previous, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = word[start:end]
                    if token not in score and end - start > 1:
                        continue
                    if start:
                        pair = last[start], token
                        fits = pairs.get(pair)
                        if fits is None:
                            fits = pairs[pair] = self._merged(pair[0] + token) == [*pair]
                    else:
                        fits = alone.get(token)
                        if fits is None:
                            fits = alone[token] = self._merged(token) == [token]
                    if fits:
                        last.append(token)
                        # a character without a piece is written as its bytes
                        counts.append(counts[start] + (1 if token in score else len(token.encode())))
                        break
            previous = word
            found[key] = bytes(counts[1:]) if max(counts) < 256 else array("I", counts[1:])
        self.words.learn(found)

    def words_of(self, text: str) -> list[str]:
        """Cut a text into words, each with the spaces before it but for one.

        The model reads a text with one more space before it, and none of its
        pieces has a space after another character.
        """
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [w[1:] for w in _WORD.findall(" " + text)]
        return text.split(" ") if text else []

    def count(self, words: list[str]) -> int:
        return sum(map(itemgetter(-1), map(self.words.__getitem__, words)))

    def fitting(self, words: list[str], limit: int) -> int:
        """Characters in the longest prefix of a text that has at most ``limit`` tokens."""
        chars = 0
        for w, total in zip(words, accumulate(self.words[w][-1] for w in words)):
            if total > limit:
                before = total - self.words[w][-1]
                inside = max((k for k, n in enumerate(self.words[w]) if before + n <= limit), default=-1)
                return max(0, chars + inside)
            chars += len(w) + 1
        return max(0, chars - 1)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    Returns id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``fitting_chars``: how many characters the longest
    prefix with at most ``limit`` tokens has.  A null text counts as empty.
    Repeated rows are counted each; other columns are ignored.
    """
    id_type = dict(docs.dtypes)[id_col]
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        counter = PrefixCounter(model.value)

        def step(keys, texts):
            texts = [t or "" for t in texts]
            cut = [counter.words_of(t) for t in texts]
            words: set[str] = set()
            for c in cut:
                words.update(c)
            counter.learn(words)
            totals = [counter.count(c) for c in cut]
            return {
                id_col: keys,
                "n_bytes": [len(t.encode()) for t in texts],
                "n_tokens": totals,
                "over_limit": [n > limit for n in totals],
                "fitting_chars": [len(t) if n <= limit else counter.fitting(c, limit)
                                  for t, c, n in zip(texts, cut, totals)],
            }
        return step

    return map_columns(
        docs.select(id_col, text_col),
        f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint", start)
