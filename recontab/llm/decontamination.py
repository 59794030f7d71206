"""Finding benchmark items inside long documents.

How much of an item a document contains is the share of the item's shingles that
the document has.  Only shingles of some item matter for that, so each document
is first reduced to those.  Reduced documents are searched by MinHash in size
partitions: the larger a document's set against an item's, the smaller their
similarity at a given containment, and the more hash functions its partition
takes, so that an item is missed with probability ``MISS`` at most.  Exact
containment then decides.
"""
from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import keep_texts, map_columns
from .shingles import SIZE, WordHasher, mix

MISS = 1e-9
FUNCTIONS = 256
FILTER_BITS = 22
ITEM_BYTES = 32 << 20  # text of the items that are searched for at once
UNSPACED_SIZE = 10  # characters that an item needs in scripts without spaces
_SALTS = mix(np.arange(1, FUNCTIONS + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
# Thai, Lao, Tibetan, Myanmar, Khmer, Japanese and Chinese are written without spaces.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_WIDE_MARKS = re.compile("[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
_PUNCTUATION = re.compile(rb"[!-/:-@\[-`{-~]+")


class SizeClass:
    """Items with sets of about one size: their shingles and MinHash signatures."""

    def __init__(self, owner: np.ndarray, shingles: np.ndarray, threshold: float) -> None:
        self.owner, self.shingles, self.threshold = owner, shingles, threshold
        self.items, first, self.sizes = np.unique(owner, return_index=True, return_counts=True)
        self.known = np.unique(shingles)
        values = np.concatenate([np.minimum.reduceat(mix(shingles * s), first) for s in _SALTS])
        order = np.argsort(values)
        self.values, self.value_item = values[order], np.tile(np.arange(len(self.items)), FUNCTIONS)[order]

    def _functions(self, size: int) -> int:
        """Hash functions that a set of up to ``size`` shingles takes."""
        smallest = int(self.sizes.min())
        similarity = self.threshold * smallest / (size + (1 - self.threshold) * smallest)
        return math.ceil(math.log(MISS) / math.log1p(-min(similarity, 0.999)))

    def search(self, found: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items contained in a document, given its distinct shingles that some item has."""
        found = found[np.isin(found, self.known)]
        if not len(found):
            return
        functions = self._functions(1 << (len(found) - 1).bit_length())
        if functions <= FUNCTIONS:
            least = mix(found[:, None] * _SALTS[:functions]).min(axis=0)
            low, high = np.searchsorted(self.values, least), np.searchsorted(self.values, least, "right")
            candidates = np.unique(np.concatenate([self.value_item[a:b] for a, b in zip(low, high)]))
        else:  # a document with much of this class: compare it with all of its items
            candidates = np.arange(len(self.items))
        mine = np.isin(self.owner, self.items[candidates])
        shared = self.owner[mine][np.isin(self.shingles[mine], found)]
        for c in candidates:
            share = (np.searchsorted(shared, self.items[c], "right") - np.searchsorted(shared, self.items[c])) / self.sizes[c]
            if share >= self.threshold:
                yield int(self.items[c]), float(share)


class ItemIndex:
    """A block of items, partitioned by the size of their sets."""

    def __init__(self, items: list[tuple[object, str]], threshold: float) -> None:
        self.hasher = WordHasher()
        texts = [normal(t) for _, t in items]
        shingles, n = self.hasher.shingles(texts)
        enough = np.array([len(t.split()) >= (SIZE if len(_UNSPACED.findall(raw)) < SIZE else UNSPACED_SIZE)
                           for t, (_, raw) in zip(texts, items)], bool)
        owner = np.repeat(np.arange(len(items)), n)
        keep = enough[owner]
        pairs = np.unique(np.stack([owner[keep].astype("u8"), shingles[keep]]), axis=1)
        owner, shingles = pairs[0].astype("i8"), pairs[1]
        self.keys = [k for k, _ in items]
        self.known = np.unique(shingles)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - FILTER_BITS)] = True
        power = np.frexp(np.bincount(owner, minlength=len(items)))[1][owner]  # sizes of a class differ by less than twice
        self.classes = [SizeClass(owner[power == p], shingles[power == p], threshold) for p in np.unique(power)]

    def search(self, found: np.ndarray) -> list[tuple[object, float]]:
        return [(self.keys[item], share) for c in self.classes for item, share in c.search(found)]

    def search_batch(self, texts: list[str | None]) -> list[list[tuple[object, float]]]:
        shingles, n = self.hasher.shingles([normal(t) for t in texts])
        hits = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
        hits = hits[np.isin(shingles[hits], self.known)]
        text = np.searchsorted(np.cumsum(n), hits, "right")
        out: list[list[tuple[object, float]]] = [[] for _ in texts]
        for k in np.unique(text):
            out[k] = self.search(np.unique(shingles[hits[text == k]]))
        return out


def normal(text: str | None) -> bytes:
    """Lower-case text without punctuation, so that marks and case hide nothing.

    Each character of a script without spaces becomes a word.
    """
    text = (text or "").lower()
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_MARKS.sub(" ", text))
    return _PUNCTUATION.sub(b" ", text.encode("utf-8", "surrogatepass"))


def _indexes(items: DataFrame, threshold: float, item_id_col: str, item_text_col: str) -> Iterator[Broadcast]:
    """Indexes of all items, in blocks that fit a task's memory."""
    some = items.where(F.col(item_text_col).isNotNull()).select(item_id_col, item_text_col)
    size = some.agg(F.coalesce(F.sum(F.octet_length(item_text_col)), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / ITEM_BYTES))
    for k in range(blocks):
        block = some.where(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in block], threshold))


def without_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that contain no item; all their columns stay as they are."""
    for index in _indexes(items, threshold, item_id_col, item_text_col):
        docs = keep_texts(docs, text_col, lambda index=index: lambda texts: [
            not found for found in index.value.search_batch(texts)])
    return docs


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Items whose shingles a document contains to at least ``threshold``.

    Returns a row for each document and item: id, item id, ``containment``.  Items
    of fewer than five words (ten characters in scripts without spaces) are no
    evidence and match nothing, nor do null texts.
    Items are sent to the tasks in blocks of ``ITEM_BYTES`` of text; documents are
    read once for each block.  Repeated documents are judged each, repeated items
    give a row each; other columns are ignored.
    """
    types = dict(docs.dtypes), dict(items.dtypes)
    found = []
    for index in _indexes(items, threshold, item_id_col, item_text_col):
        def start(index=index):
            def step(keys, texts):
                rows = [(key, item, share) for key, got in zip(keys, index.value.search_batch(texts)) for item, share in got]
                return {"document": [r[0] for r in rows], "item": [r[1] for r in rows], "containment": [r[2] for r in rows]}
            return step

        found.append(map_columns(
            docs.select(id_col, text_col), f"document {types[0][id_col]}, item {types[1][item_id_col]}, containment double",
            start))
    return (reduce(DataFrame.unionAll, found)
            .select(F.col("document").alias(id_col), F.col("item").alias(item_id_col), "containment"))
