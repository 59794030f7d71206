"""Ranked search of all documents for each of many items, by their shared terms.

Documents are cut down to the terms that items have.  Those with equal term counts and
equal length class score alike for every item, so such documents form one class, which is
scored once; a class then stands for its members with the lowest ids.  Each task
scores its classes against all items of a block and passes on only the best of each item.
"""
from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .batches import map_columns, pieces

# Everything in ASCII but letters and digits separates terms; A-Z are lower-cased.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SLICE_BYTES = 4 << 20  # texts are cut into terms in slices of about this size
BLOCK_TERMS = 500_000  # terms of the items that are searched for in one pass, an item's repeats aside
CELLS = 200_000  # scores of classes for items that are worked out at once


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, slice by slice."""
    at, text = 0, text or b""
    while at < len(text):
        end = at + SLICE_BYTES
        folded = text[at:end].translate(FOLD)
        cut = folded.rfind(b" ") + 1 if end < len(text) else len(folded)
        while not cut:  # a term longer than the slice
            end += SLICE_BYTES
            folded = text[at:end].translate(FOLD)
            cut = folded.rfind(b" ") + 1 if end < len(text) else len(folded)
        yield folded[:cut].split()
        at += cut


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct terms of each item: item, term."""
    def step(keys, texts):
        pairs = {(k, t) for k, text in zip(keys, texts) for some in terms(text) for t in some}
        return {"item": [k for k, _ in pairs], "term": [t for _, t in pairs]}

    columns = items.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return map_columns(columns, "item bigint, term binary", lambda: step).distinct()


def _bags(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Each document's number of terms ``n`` and the ``terms`` of the vocabulary in it, by
    their place there, with their ``counts``."""
    places = docs.sparkSession.sparkContext.broadcast({t: k for k, t in enumerate(vocabulary)})

    def start():
        place = places.value.get

        def step(keys, texts):
            lengths, found = [], []
            for text in texts:
                bag, n = Counter(), 0
                for some in terms(text):
                    n += len(some)
                    bag.update(map(place, some))
                bag.pop(None, None)
                lengths.append(n)
                found.append(sorted(bag.items()))
            return {"doc": keys, "n": lengths, "terms": [[t for t, _ in b] for b in found], "counts": [[c for _, c in b] for b in found]}
        return step

    columns = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return map_columns(columns, "doc bigint, n bigint, terms array<int>, counts array<bigint>", start)


def _length_class(n: Column, documents: int, length: int) -> Column:
    """Half of 100 for any document and half by its length against the mean."""
    share = n.cast("decimal(19,0)") * F.lit(50 * documents).cast("decimal(19,0)")
    return F.lit(50).cast("bigint") + F.call_function("div", share, F.lit(max(length, 1)).cast("decimal(19,0)")).cast("bigint")


def _classes(bags: DataFrame, top: int) -> DataFrame:
    """Documents with equal terms, counts and length class, with the ``top`` lowest ids of each class.

    The hash of a class decides where its documents meet and all of its columns whether
    they are equal.  Each task first picks its own lowest ids, so large classes stay small.
    """
    same = ["hash", "m", "terms", "counts"]
    hashed = bags.select("doc", F.xxhash64("m", "terms", "counts").alias("hash"), "m", "terms", "counts")
    lowest = hashed.withColumn("rank", F.row_number().over(Window.partitionBy(*same).orderBy("doc"))).where(F.col("rank") <= top)
    return lowest.groupBy(*same).agg(F.sort_array(F.collect_list("doc")).alias("members")).drop("hash")


@dataclass
class Scorer:
    """Scores classes of documents against items and holds the best ``top`` of each item."""

    items: np.ndarray  # their ids
    first: np.ndarray  # where the holders of each term begin
    holders: np.ndarray  # places of items, by term
    weights: np.ndarray
    top: int

    def __post_init__(self) -> None:
        self.least = np.ones(len(self.items), "i8")  # a score below it is no longer needed
        self.held = None

    def add(self, batch: pa.RecordBatch) -> None:
        rows = max(1, CELLS // len(self.items))
        for at in range(0, batch.num_rows, rows):
            self._add(batch.slice(at, rows))

    def _scores(self, m: np.ndarray, term: np.ndarray, count: np.ndarray, row: np.ndarray) -> np.ndarray:
        value = self.weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * m[row]))
        n = self.first[term + 1] - self.first[term]
        source = np.repeat(np.arange(len(term)), n)
        holder = self.holders[np.arange(n.sum()) + np.repeat(self.first[term] - (np.cumsum(n) - n), n)]
        scores = np.zeros(len(m) * len(self.items), "i8")
        np.add.at(scores, row[source] * len(self.items) + holder, value[source])
        return scores.reshape(len(m), -1)

    def _add(self, batch: pa.RecordBatch) -> None:
        m, found, counts, members = (batch.column(k) for k in ("m", "terms", "counts", "members"))
        row = np.repeat(np.arange(len(m)), found.value_lengths().to_numpy())
        scores = self._scores(m.to_numpy(), found.flatten().to_numpy(), counts.flatten().to_numpy(), row)
        row, item = np.nonzero(scores >= self.least)
        lowest = members.flatten().to_numpy()[np.cumsum(members.value_lengths().to_numpy()) - members.value_lengths().to_numpy()]
        new = pa.table({"item": item, "score": scores[row, item], "lowest": lowest[row], "members": members.take(pa.array(row))})
        self.held = pa.concat_tables([self.held, new]) if self.held else new
        if len(self.held) > 2 * self.top * len(self.items):
            self._drop()

    def _drop(self) -> None:
        item, score, lowest = (self.held.column(k).to_numpy() for k in ("item", "score", "lowest"))
        order = np.lexsort((lowest, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.held = self.held.take(pa.array(order[rank < self.top])).combine_chunks()
        full = rank == self.top - 1
        self.least[item[full]] = score[order[full]]

    def best(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            self._drop()
            ids = pa.array(self.items[self.held.column("item").to_numpy()])
            yield from self.held.select(["score", "members"]).add_column(0, "item", ids).to_batches(max_chunksize=10_000)


def _best_of_block(docs: DataFrame, block: DataFrame, top: int, id_col: str, text_col: str) -> DataFrame:
    """item, rank, doc and score of the best documents of the items of one block."""
    pairs = block.groupBy("term").agg(F.sort_array(F.collect_list("item")).alias("items")).orderBy("term").collect()
    bags = materialize(_bags(docs, [bytes(r["term"]) for r in pairs], id_col, text_col), "search-bags")
    documents, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(k, 0) + 1))) for k in range(len(pairs))], "i8")
    items = np.unique(np.array([i for r in pairs for i in r["items"]], "i8"))
    first = np.cumsum([0, *(len(r["items"]) for r in pairs)])
    model = docs.sparkSession.sparkContext.broadcast(
        (items, first, np.searchsorted(items, [i for r in pairs for i in r["items"]]), weights, top))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*model.value)
        for whole in batches:
            for batch in pieces(whole):
                scorer.add(batch)
        yield from scorer.best()

    known = bags.where(F.col("doc").isNotNull() & (F.size("terms") > 0))
    classes = _classes(known.withColumn("m", _length_class(F.col("n"), documents, length)), top)
    scored = classes.mapInArrow(score, "item bigint, score bigint, members array<bigint>")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (scored.select("item", "score", F.explode("members").alias("doc"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def search(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item id, ``rank`` (from 1), document id, ``score``.

    Rare terms count more, further repeats of a term less, and long documents less for the same
    terms.  Equal scores rank by ascending document id; scores of 0 are left out.  Ids are integers.
    Null texts have no terms.  Documents without an id count in the statistics but are not
    returned, nor are items without one.  Rows that share an item id are one item with the terms
    of all; repeated documents are ranked each.  Other columns are ignored, and an empty table on
    either side gives an empty result.  More items than a block holds take a pass for each block.
    """
    wanted = materialize(_item_terms(items.where(F.col(item_col).isNotNull()), item_col, text_col), "search-items")
    blocks = max(1, math.ceil(wanted.count() / BLOCK_TERMS))
    found = [_best_of_block(docs, wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k), top, id_col, text_col)
             for k in range(blocks)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return best.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
