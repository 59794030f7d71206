"""Scoring texts with a Katz backoff language model of word pairs.

Counts of pairs seen in training are discounted by Good-Turing; what that frees
goes to the words not seen after a word, in proportion to their unigram
probability, with weights that make every word's distribution sum to one exactly.

Texts are packed in blocks, as word hashes and places among them.  What the model needs
are sums over all blocks: the counts of words and pairs, and what is kept and covered
after each word.  Each block sends its distinct keys once, as sorted arrays cut into
ranges; each range is summed in one task, which answers every block in the order of its
keys.  So a frequent word costs one key for each block, and pairs travel once.
"""
from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .batches import BATCH_BYTES, arrow_schema, map_columns
from .shingles import WordHasher, mix

START, END = 1, 2  # stand before the first word and after the last
DISCOUNTED = 5  # pairs seen more often keep their count
BLOCK_BYTES = 2 * BATCH_BYTES  # larger blocks repeat fewer words and pairs
RANGE_TOKENS = 1 << 20  # tokens of all texts for each range of keys
COMMON = 1 << 16  # words with short codes

_NUMBERS = {"words": "i8", "common pairs": "i8", "pairs": "i8", "contexts": "f8"}  # what is summed for each kind of key
_ASKED = "kind string, range bigint, block bigint, keys binary, sums binary"
_TOLD = "kind string, range bigint, block bigint, sums binary, figures array<double>"


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the first byte of all before the second of all."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view("u1").T)
    return values.size.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, dtype: str) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd"), "u1").reshape(size, n)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "u8"), dtype="u8")


def word_pairs(docs: DataFrame, id_col: str, text_col: str, train_col: str) -> DataFrame:
    """The texts in blocks: ids, ``train``, numbers of tokens, distinct word hashes and each token's place in them.

    Every text ends with one end token.  Repeated ids are texts of their own.
    """
    def start():
        hasher = WordHasher()

        def step(rows, keys, train, texts):
            words, counts = hasher.words([(t or "").encode("utf-8", "surrogatepass").lower() for t in texts])
            tokens = np.insert(words, np.cumsum(counts), np.uint64(END))
            distinct, places, often = np.unique(np.append(tokens, np.uint64(START)), return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")  # small places for frequent words pack well
            return {"block": rows[:1], "doc": [keys], "train": [train], "n": [counts + 1],
                    "words": [_pack(distinct[order])], "tokens": [_pack(np.argsort(order)[places[:-1]].astype("u4"))]}
        return step

    marked = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc"),
                         F.col(train_col).alias("train"), F.col(text_col).alias("text"))
    return map_columns(marked, "block bigint, doc array<bigint>, train array<boolean>, n array<bigint>, words binary, tokens binary", start,
                       BLOCK_BYTES)


class _Block:
    """The texts of one block, with their distinct pairs in the order of the pairs' hashes."""

    def __init__(self, row: dict, common: np.ndarray) -> None:
        self.id, self.doc, self.train = row["block"], row["doc"], row["train"]
        self.n = np.array(row["n"])
        words = _unpack(row["words"], "u8")
        order = np.argsort(words)
        self.words, self.tokens = words[order], np.argsort(order)[_unpack(row["tokens"], "u4")]
        self.first = np.cumsum(self.n) - self.n
        self.prev = np.roll(self.tokens, 1)
        self.prev[self.first] = np.searchsorted(self.words, np.uint64(START))
        code = np.searchsorted(common, self.words)
        code = np.where(common[np.minimum(code, len(common) - 1)] == self.words, code, -1)
        a, b = code[self.prev], code[self.tokens]
        # Pairs of common words take 32 bits, spread evenly; the zeros after them pack to nothing.
        short = (a * COMMON + b).astype("u4") * np.uint32(0x9E3779B1)
        both = np.where((a >= 0) & (b >= 0), short.astype("u8") << np.uint64(32),
                        mix(self.words[self.prev] * np.uint64(0xD6E8FEB86659FD93) + self.words[self.tokens]) | np.uint64(1))
        self.pairs, at, self.pair = np.unique(both, return_index=True, return_inverse=True)
        self.pair_prev, self.pair_word = self.prev[at], self.tokens[at]

    def ask(self, kind: str, keys: np.ndarray, sums: np.ndarray, ranges: int) -> list[dict]:
        """This block's part of the sums for its sorted keys, cut into ranges of keys."""
        edges = [*np.searchsorted(keys, np.array([(k << 64) // ranges for k in range(ranges)], "u8")).tolist(), len(keys)]
        return [{"kind": kind, "range": k, "block": self.id, "keys": _pack_sorted(keys[a:b]), "sums": _pack(sums[:, a:b].astype(_NUMBERS[kind]))}
                for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]

    def ask_counts(self, ranges: int) -> list[dict]:
        """How often training texts have each word and pair."""
        common = self.pairs << np.uint64(32) == 0
        learnt = np.repeat(np.array(self.train, float), self.n)
        times = np.bincount(self.pair, learnt, len(self.pairs))[None]
        return [*self.ask("words", self.words, np.bincount(self.tokens, learnt, len(self.words))[None], ranges),
                *self.ask("common pairs", self.pairs[common], times[:, common], ranges),
                *self.ask("pairs", self.pairs[~common], times[:, ~common], ranges)]

    def pair_counts(self, answers: list[dict]) -> np.ndarray:
        common = self.pairs << np.uint64(32) == 0
        told = np.zeros((2, len(self.pairs)), "i8")
        told[:, common], told[:, ~common] = _told(answers, "common pairs"), _told(answers, "pairs")
        return told

    def followed(self, times: np.ndarray) -> np.ndarray:
        """How often something follows each word found so many times: every time, but for the end; every text has a start."""
        times = times.copy()
        start, end = np.searchsorted(self.words, np.array([START, END], "u8"))
        times[start], times[end] = times[end], 0
        return times

    def followers(self, answers: list[dict], factors: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """What discounts free after each word and the unigram counts of its followers, by the pairs that this block is
        the first to have; and which words other blocks have too."""
        (words, holders), (count, mine) = _told(answers, "words"), self.pair_counts(answers)
        own = (mine > 0) & (count > 0)
        freed, covered = count[own] - discounted(count[own], factors), words[self.pair_word[own]] + 1
        sums = np.stack([np.bincount(self.pair_prev[own], x, len(words)) for x in (freed, covered)], dtype="f8")  # bincount of nothing gives integers
        return sums, holders != 1


def _told(answers: list[dict], kind: str) -> np.ndarray:
    """The sums for all keys of a kind, one row each; last, for the first block with a key, how many have it, and 0 for others."""
    own = sorted((a for a in answers if a["kind"] == kind), key=lambda a: a["range"])
    rows = 3 if kind == "contexts" else 2
    return np.concatenate([np.zeros((rows, 0), _NUMBERS[kind]), *(_unpack(a["sums"], _NUMBERS[kind]).reshape(rows, -1) for a in own)], axis=1)


def _sum_range(asked: pa.Table) -> pa.Table:
    """Sums of one range of keys over all blocks, for each block in the order of its keys.

    ``figures`` are taken over the keys that a block is the first to have: the sum of
    counts, how many are above 0, and how many are 1, 2 and so on.
    """
    rows = sorted(asked.to_pylist(), key=lambda r: r["block"])
    keys = [_unpack_sorted(r.pop("keys")) for r in rows]
    numbers = _NUMBERS[rows[0]["kind"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    parts = np.concatenate([_unpack(r["sums"], numbers).reshape(-1, len(k)) for r, k in zip(rows, keys)], axis=1)
    mine = np.zeros(len(place))
    mine[first] = np.bincount(place)
    sums = np.stack([*(np.bincount(place, part)[place] for part in parts), mine])
    for r, told in zip(rows, np.split(sums, cuts, axis=1)):
        count = told[0][told[-1] > 0]
        r["sums"] = _pack(told.astype(numbers))
        r["figures"] = [float(x) for x in (count.sum(), (count > 0).sum(), *((count == k).sum() for k in range(1, DISCOUNTED + 2)))]
    return pa.Table.from_pylist(rows)


def good_turing(seen: dict[int, int]) -> dict[int, float]:
    """Discount factors of the counts up to ``DISCOUNTED`` from the number of pairs with each count.

    Where the counts are too few for a factor between 0 and 1, half a pair is taken off.
    """
    factors = {}
    n = [0, *(seen.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


@dataclass
class Model:
    """What the blocks have been told of their words and pairs, and the figures of the whole."""

    blocks: DataFrame
    counts: DataFrame
    ranges: int
    common: np.ndarray
    tokens: int
    distinct: int
    factors: dict[int, float]

    def unigram(self, count):
        """Chance of a word by its count; one share is kept for all unknown words."""
        return (count + 1) / (self.tokens + self.distinct + 1)

    @property
    def words(self) -> DataFrame:
        """Words of training: ``word, count``."""
        def rows(block, answers):
            count, mine = _told(answers, "words")
            own = (mine > 0) & (count > 0)
            return {"word": block.words[own].view("i8"), "count": count[own].astype("i8")}
        return _each_block(self, self.counts, rows, "word bigint, count bigint")

    @property
    def seen(self) -> DataFrame:
        """Pairs of training: ``prev, word, chance``."""
        def rows(block, answers):
            count, mine = block.pair_counts(answers)
            own = (mine > 0) & (count > 0)
            prev = block.pair_prev[own]
            return {"prev": block.words[prev].view("i8"), "word": block.words[block.pair_word[own]].view("i8"),
                    "chance": discounted(count[own], factors) * after(block, answers)[0][prev]}
        factors, after = self.factors, self._after()
        return _each_block(self, self.answers(), rows, "prev bigint, word bigint, chance double")

    @property
    def weights(self) -> DataFrame:
        """What a word leaves to those not seen after it: ``prev, weight``."""
        def rows(block, answers):
            own = (_told(answers, "words")[1] > 0) & (block.followed(_told(answers, "words")[0]) > 0)
            return {"prev": block.words[own].view("i8"), "weight": after(block, answers)[1][own]}
        after = self._after()
        return _each_block(self, self.answers(), rows, "prev bigint, weight double")

    def answers(self) -> DataFrame:
        """Counts of words and pairs, and for each word what discounts free after it and the unigram counts of its followers."""
        def ask(block, answers):
            sums, shared = block.followers(answers, factors)
            rows = block.ask("contexts", block.words[shared], sums[:, shared], ranges)
            return {name: [r[name] for r in rows] for name in ("kind", "range", "block", "keys", "sums")}
        factors, ranges = self.factors, self.ranges
        asked = _each_block(self, self.counts, ask, _ASKED)
        return self.counts.unionByName(asked.groupBy("kind", "range").applyInArrow(_sum_range, _TOLD))

    def _after(self) -> Callable:
        everything, factors = self.tokens + self.distinct + 1, self.factors

        def after(block, answers):
            """Share of each discounted count after a word, and the weight of words not seen after it (1 if nothing was)."""
            sums, shared = block.followers(answers, factors)
            sums[:, shared] = _told(answers, "contexts")[:2]
            freed, covered = sums
            total = block.followed(_told(answers, "words")[0])
            known = total > 0
            total = np.where(known, total, 1)
            kept = np.where(known, total - freed, 1)
            # Where all followers were seen too often for a discount, half a pair is taken off them together.
            scale = np.where(kept < total - 1e-9, 1.0, (total - 0.5) / kept)
            return scale / total, np.where(known, (1 - kept * scale / total) / (1 - covered / everything), 1.0)
        return after


def discounted(count: np.ndarray, factors: dict[int, float]) -> np.ndarray:
    """Counts of pairs less what is kept for pairs not seen."""
    by_count = np.array([1.0, *(factors[r] for r in range(1, DISCOUNTED + 1)), 1.0])
    return count * by_count[np.minimum(count, DISCOUNTED + 1).astype("i8")]


def _each_block(model: Model, answers: DataFrame, rows: Callable[[_Block, list[dict]], dict], schema: str) -> DataFrame:
    """What ``rows`` makes of each block and of all that it has been told."""
    def run(block: pa.Table, told: pa.Table) -> pa.Table:
        return pa.table(rows(_Block(block.to_pylist()[0], common), told.to_pylist()), schema=out)

    out, common = arrow_schema(schema), model.common
    told = answers.select("block", "kind", "range", "sums")
    return model.blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(run, schema)


def fit(blocks: DataFrame) -> Model:
    """The model of the training texts among those of ``word_pairs``."""
    blocks = materialize(blocks, "lm-texts")
    size = blocks.agg(F.sum(F.aggregate("n", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    ranges = size // RANGE_TOKENS + 1
    # The frequent words of any block will do: codes make keys shorter and change no result.
    example = blocks.select("words").first()
    common = np.sort(_unpack(example[0], "u8")[:COMMON]) if example else np.zeros(1, "u8")

    def ask(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(_Block(batch.slice(k, 1).to_pylist()[0], common).ask_counts(ranges))

    counts = materialize(blocks.mapInArrow(ask, _ASKED).groupBy("kind", "range").applyInArrow(_sum_range, _TOLD), "lm-counts")
    figures = {r["kind"]: [int(x) for x in r[1:]] for r in counts.groupBy("kind").agg(
        *(F.sum(F.col("figures")[k]) for k in range(DISCOUNTED + 3))).collect()}
    tokens, distinct, *_ = figures.get("words", [0, 0])
    seen = {r: sum(figures[kind][r + 1] for kind in figures if kind != "words") for r in range(1, DISCOUNTED + 2)}
    return Model(blocks, counts, ranges, common, tokens, distinct, good_turing(seen))


def score_documents(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``train_col`` holds and score every whole text.

    Returns id, ``train``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability by add-one
    unigrams) and ``score`` (by the backoff model).  A null text has only its end.
    Repeated rows are scored each; a null in ``train_col`` counts as false.  Without
    training rows every word is unknown.  Other columns are ignored.
    """
    docs = docs.withColumn(train_col, F.coalesce(train_col, F.lit(False)))
    model = fit(word_pairs(docs, id_col, text_col, train_col))
    factors, after, everything = model.factors, model._after(), model.tokens + model.distinct + 1

    def rows(block, answers):
        word_count, pair_count = _told(answers, "words")[0], block.pair_counts(answers)[0]
        share, weight = after(block, answers)
        unigram = (word_count + 1) / everything
        chance = np.where(pair_count > 0, discounted(pair_count, factors) * share[block.pair_prev],
                          weight[block.pair_prev] * unigram[block.pair_word])
        base, known = np.log10(unigram)[block.tokens], (word_count > 0)[block.tokens]
        return {"doc": block.doc, "train": block.train, "n_tokens": block.n, "n_known": np.add.reduceat(known.astype("i8"), block.first),
                "base_score": np.add.reduceat(base, block.first), "score": np.add.reduceat(np.log10(chance)[block.pair], block.first)}

    scored = _each_block(model, model.answers(), rows,
                         "doc bigint, train boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("doc").alias(id_col), "train", "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
