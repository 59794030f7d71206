"""Byte-level BPE: encoding by merge rank, and decoding.

The merges that wait in a batch of pre-tokens are kept in one rank queue: a
bucket of positions for each merge rank, and a two-level bitmap of the ranks
whose buckets hold something.  Finding the lowest set bit gives the next rank;
a merge relinks its neighbours and files their new pairs; entries that a merge
has made stale are skipped when their bucket is read.  Work is in proportion to
the number of bytes however long a pre-token is.
"""
from __future__ import annotations

import base64
import hashlib
import re
from array import array
from itertools import compress

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import Remembered, map_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A task forgets the encodings it remembers when it holds more words than this.


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class RankQueue:
    """Non-empty ranks in a two-level bitmap, each with a bucket of positions."""

    def __init__(self) -> None:
        self.top = 0
        self.leaves: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def add(self, rank: int, positions: list[int]) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.extend(positions)
            return
        self.buckets[rank] = positions
        leaf = rank >> 8
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
        self.top |= 1 << leaf

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank with its positions from left to right."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        low = bits & -bits
        self.leaves[leaf] = bits ^ low
        if bits == low:
            self.top ^= 1 << leaf
        rank = leaf << 8 | low.bit_length() - 1
        bucket = self.buckets.pop(rank)
        bucket.sort()
        return rank, bucket


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = [ranks[bytes([b])] for b in range(256)]
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.pre_tokens: dict[str, bytes] = {}
        self.words = Remembered()

    def merge(self, pre_tokens: list[bytes]) -> list[bytes]:
        """The ids of each pre-token, packed as little-endian unsigned 32-bit integers."""
        ranks, tokens, of_byte = self.ranks, self.tokens, self.of_byte
        data = b"".join(pre_tokens)
        size = len(data)
        ids = [of_byte[b] for b in data]
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        end = 0
        for p in pre_tokens:  # no pair reaches over the end of a pre-token
            if p:
                before[end] = -1
                end += len(p)
                after[end - 1] = -1
        pair_rank = [-1] * size
        first: dict[int, list[int]] = {}
        of_pair: dict[bytes, int] = {}
        for at in range(size - 1):
            if after[at] >= 0:
                pair = data[at:at + 2]
                rank = of_pair.get(pair)
                if rank is None:
                    rank = of_pair[pair] = ranks.get(pair, -1)
                if rank >= 0:
                    pair_rank[at] = rank
                    if rank in first:
                        first[rank].append(at)
                    else:
                        first[rank] = [at]
        queue = RankQueue()
        for rank, positions in first.items():
            queue.add(rank, positions)
        buckets, rank_of, add = queue.buckets, ranks.get, queue.add
        alive = bytearray(b"\1") * size
        while queue.top:
            rank, bucket = queue.pop()
            merged = tokens[rank]
            for k, at in enumerate(bucket):
                if pair_rank[at] != rank:
                    continue  # stale: one of the two tokens has been merged since
                gone = after[at]
                after[at] = right = after[gone]
                ids[at] = rank
                alive[gone] = 0
                pair_rank[gone] = -1
                lowest = rank
                if right >= 0:
                    before[right] = at
                    pair_rank[at] = new = rank_of(merged + tokens[ids[right]], -1)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(at)
                        else:
                            add(new, [at])
                        if new < lowest:
                            lowest = new
                else:
                    pair_rank[at] = -1
                left = before[at]
                if left >= 0:
                    pair_rank[left] = new = rank_of(tokens[ids[left]] + merged, -1)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            add(new, [left])
                        if new < lowest:
                            lowest = new
                if lowest < rank:  # a merge of lower rank has come up: it goes first
                    if k + 1 < len(bucket):
                        add(rank, bucket[k + 1:])
                    break
        out, start = [], 0
        for p in pre_tokens:
            stop = start + len(p)
            out.append(array("I", compress(ids[start:stop], alive[start:stop])).tobytes())
            start = stop
        return out

    def _encode_new(self, cuts: set[str]) -> dict[str, bytes]:
        split = {c: self.pattern.findall(c) for c in cuts}
        new = list({p for parts in split.values() for p in parts if p not in self.pre_tokens})
        for at in range(0, len(new), 5_000):
            some = new[at:at + 5_000]
            self.pre_tokens.update(zip(some, self.merge([p.encode() for p in some])))
        return {c: b"".join([self.pre_tokens[p] for p in parts]) for c, parts in split.items()}

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; a null text has none.

        No match of the pattern spans a space that stands between two
        characters other than white space, so texts are cut there and each
        distinct cut is encoded once.  Runs of white space stay whole.
        """
        cuts = [_cut(t or "") for t in texts]
        firsts = self._encode_new({c[0] for c in cuts})
        if self.words.make_room():
            self.pre_tokens.clear()
        words: set[str] = set()
        for c in cuts:
            words.update(c)
        new = self._encode_new({" " + w for w in words.difference(self.words)})
        self.words.learn({w[1:]: ids for w, ids in new.items()})
        of = self.words.__getitem__
        return [firsts[c[0]] + b"".join(map(of, c[1:])) for c in cuts]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I")))


_NEXT_TO_SPACE = re.compile(r" \s|\s ")
_CUT = regex.compile(r"(?<=\S) (?=\S)")


def _cut(text: str) -> list[str]:
    """Cut a text at each space that stands between two other characters."""
    return _CUT.split(text) if _NEXT_TO_SPACE.search(text) else text.split(" ")


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: id, ``ids`` (packed unsigned 32-bit integers), ``n_tokens``.

    A null or empty text has no ids.  Rows are kept as they come: repeated rows
    are encoded each, null ids stay null.  Other columns are ignored.
    """
    id_type = dict(docs.dtypes)[id_col]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        bpe = ByteBpe(ranks.value)

        def step(keys, texts):
            ids = bpe.encode_batch(texts)
            return {id_col: keys, "ids": ids, "n_tokens": [len(x) // 4 for x in ids]}
        return step

    return map_columns(docs.select(id_col, text_col), f"`{id_col}` {id_type}, ids binary, n_tokens bigint", start)


def decode_documents(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode packed ids: id and ``decoded`` (bytes; null ids give none)."""
    id_type = dict(encoded.dtypes)[id_col]
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        bpe = ByteBpe(ranks.value)
        return lambda keys, ids: {id_col: keys, "decoded": [bpe.decode(x or b"") for x in ids]}

    return map_columns(encoded.select(id_col, ids_col), f"`{id_col}` {id_type}, decoded binary", start)


def round_trip_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the ids again: id, ``n_tokens``, ``ids_sha256``,
    ``decoded_sha256`` (lowercase hex), in one pass that keeps neither ids nor bytes."""
    id_type = dict(docs.dtypes)[id_col]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        bpe = ByteBpe(ranks.value)

        def step(keys, texts):
            ids = bpe.encode_batch(texts)
            return {
                id_col: keys,
                "n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids],
            }
        return step

    return map_columns(
        docs.select(F.col(id_col), F.col(text_col)),
        f"`{id_col}` {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)
