"""Token ids in seekable compressed files.

A file holds the ids of its documents one after another, as little-endian
unsigned 32-bit integers, in independent zstandard frames.  One more frame lists
the documents and their lengths.  A skippable frame closes the file: a seek table
with the compressed size, the size and the checksum of every frame.  A reader
finds a document in the list and decompresses only the frames that hold it, and
any zstandard tool can decompress the whole file.
"""
from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, scratch_path
from .batches import Remembered, kept_by_worker, pieces

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_BYTES = 1 << 20


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes documents to one file."""

    def __init__(self, out, level: int = 1) -> None:
        self.out, self.level = out, level
        self.frames: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0
        self.keys: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, key: int | None, ids: bytes) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= FRAME_BYTES:
            self._flush()

    def _flush(self) -> None:
        data = b"".join(self.waiting)
        for at in range(0, len(data), FRAME_BYTES):
            self._frame(data[at:at + FRAME_BYTES])
        self.waiting, self.waiting_bytes = [], 0

    def _frame(self, data: bytes) -> None:
        frame = zstandard.ZstdCompressor(level=self.level).compress(data)
        self.out.write(frame)
        self.frames.append((len(frame), len(data), _checksum(data)))

    def close(self) -> int:
        """Write the list of documents and the seek table; returns the number of ids."""
        self._flush()
        has_key = np.array([k is not None for k in self.keys], "u1")
        keys = np.array([k or 0 for k in self.keys], "<i8")
        self._frame(has_key.tobytes() + keys.tobytes() + np.array(self.lengths, "<u4").tobytes())
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 1 << 7, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        return sum(self.lengths)


class FrameReader:
    """Reads documents of one file, decompressing only the frames they lie in."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        count, flags, magic = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if magic != SEEKABLE_MAGIC or flags != 1 << 7:
            raise ValueError("not a seekable file with checksums")
        table = np.frombuffer(self._bytes(size - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3)
        self.packed, self.sizes, self.sums = (table[:, k].astype("i8") for k in range(3))
        self.offsets = np.concatenate([[0], np.cumsum(self.packed)])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:-1])])
        listed = self.frame(count - 1)
        n = len(listed) // 13
        has_key = np.frombuffer(listed, "u1", n)
        self.keys = [k if h else None for k, h in zip(np.frombuffer(listed, "<i8", n, n).tolist(), has_key)]
        self.lengths = np.frombuffer(listed, "<u4", n, 9 * n).astype("i8")
        self.begins = np.concatenate([[0], np.cumsum(self.lengths)])

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(int(at))
        return self.source.read(int(size))

    def frame(self, k: int) -> bytes:
        """Decompress one frame and check it."""
        data = zstandard.ZstdDecompressor().decompress(
            self._bytes(self.offsets[k], self.packed[k]), max_output_size=max(1, int(self.sizes[k])))
        if len(data) != self.sizes[k] or _checksum(data) != self.sums[k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """Key, position of the first id and ids of the documents at the given places (else all)."""
        held, data = -1, b""
        for d in range(len(self.keys)) if wanted is None else wanted:
            at, stop, parts = int(self.begins[d]) * 4, int(self.begins[d + 1]) * 4, []
            while at < stop:
                k = int(np.searchsorted(self.starts[1:], at, "right"))
                if k != held:
                    held, data = k, self.frame(k)
                begin = at - int(self.starts[k])
                parts.append(data[begin:begin + stop - at])
                at += len(parts[-1])
            yield self.keys[d], int(self.begins[d]), b"".join(parts)


# Words of Latin-1 characters fall into runs of letters, single digits and runs of other
# marks in the same way under every pattern of the kind; "<" may open a special token.
_PLAIN = re.compile("[!-;=-~\u00a1-\u00ff]+").fullmatch
_LETTER = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff"
_DIGIT = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_parts = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^{_LETTER}{_DIGIT}]+").findall


class WordCache:
    """Encodes texts with a ``tokenizers`` file, each distinct word once.

    For tokenizers that drop white space and never join characters across it.
    Where they also lower-case and mark the last token of each part of a word,
    new words are cut into parts, and all distinct parts are encoded as one text.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words = Remembered()
        model = json.loads(definition)["model"]
        suffix = model.get("end_of_word_suffix")
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.last[[k for token, k in model["vocab"].items() if token.endswith(suffix)]] = True
        probe = "aB'll12\u00c9,.c"
        self.by_parts = bool(suffix) and self._one_by_one([probe]) == [b"".join(self._parts(_parts(probe.lower())) or [])]

    def _one_by_one(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _parts(self, parts: list[str]) -> list[bytes] | None:
        """The ids of each part; None if the tokenizer cuts them further."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(parts) else None

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        plain = [w for w in words if _PLAIN(w)] if self.by_parts else []
        cut = [_parts(w.lower()) for w in plain]
        parts = list(set().union(*cut))
        ids = self._parts(parts) if parts else None
        if ids is None:
            return dict(zip(words, self._one_by_one(words)))
        of = dict(zip(parts, ids)).__getitem__
        found = {w: b"".join(map(of, c)) for w, c in zip(plain, cut)}
        others = [w for w in words if w not in found]
        return found | dict(zip(others, self._one_by_one(others)))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        cut = [(t or "").replace("\n", " ").split(" ") for t in texts]
        self.words.make_room()
        words: set[str] = set()
        for c in cut:
            words.update(c)
        new = [w for w in words if w not in self.words]
        for at in range(0, len(new), 50_000):
            self.words.learn(self._encode(new[at:at + 50_000]))
        return [b"".join(map(self.words.__getitem__, c)) for c in cut]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ids.

    Returns the manifest: one row for each file with its ``file``, place in the
    order (``part``), ``n_docs`` and ``n_tokens``.  Ids are integers; null ids come
    first.  A null text has only its end id.  Equal ids are all written.  A task
    that is run again writes a new file, and the manifest names only the files
    of the tasks that count.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    tokenizer = hashlib.sha256(definition.value.encode()).hexdigest()
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        part = TaskContext.get().partitionId()
        words = kept_by_worker(f"words {tokenizer}", lambda: WordCache(definition.value))
        fs, base = pafs.FileSystem.from_uri(folder)
        name, writer, out = f"part-{part:06d}-{uuid.uuid4().hex}.zst", None, None
        for whole in batches:
            for batch in pieces(whole):
                if writer is None:
                    fs.create_dir(base, recursive=True)
                    out = fs.open_output_stream(f"{base}/{name}", compression=None)
                    writer = FrameWriter(out)
                keys, texts = (c.to_pylist() for c in batch.columns)
                for key, ids in zip(keys, words.encode_batch(texts)):
                    writer.add(key, ids + end)
        if writer is not None:
            total = writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "file": [name], "n_docs": [len(writer.keys)], "n_tokens": [total]})

    ordered = (docs.select(F.col(id_col).cast("bigint").alias("key"), F.col(text_col).alias("body"))
               .repartitionByRange("key", F.hash("body")).sortWithinPartitions("key", "body"))
    return ordered.mapInArrow(write, "part bigint, file string, n_docs bigint, n_tokens bigint")


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Read files of a manifest: id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of each document."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{root}/{row['file']}") as source:
                    got = [(k, row["base"] + at, len(ids) // 4, zlib.crc32(ids))
                           for k, at, ids in FrameReader(source).documents()]
                columns = zip(*got) if got else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], [id_col, "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(read, f"`{id_col}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_digests(docs: DataFrame, tokenizer_path: str, end_id: int = 2, folder: str | None = None,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all texts to token files and read every document back from them.

    ``folder`` is a URI that all executors reach; by default a new one under the
    session's checkpoint folder.
    """
    folder = folder or scratch_path(docs.sparkSession, "token-files")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{os.path.abspath(folder)}"
    manifest = materialize(write_token_files(docs, tokenizer_path, folder, end_id, id_col, text_col), "token-manifest")
    return read_token_files(manifest, folder, id_col)
