"""Applying a plain function to the Arrow batches of a DataFrame."""
from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sized
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Batches are cut to about this many bytes of string data, so that one batch of
# very long texts does not fill a worker's memory.
BATCH_BYTES = 8 << 20
MEMORY_BYTES = 128 << 20
ENTRY_BYTES = 120  # of a word and its value besides their characters


def pieces(batch: pa.RecordBatch, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each piece holds about ``limit`` bytes (one row at least)."""
    if not batch.num_rows:
        return
    step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def map_columns(
    df: DataFrame,
    schema: str,
    start: Callable[[], Callable[..., dict[str, list]]],
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Map the columns of ``df`` to the columns of ``schema``, batch by batch.

    ``start`` runs once in each task and returns the function that gets one
    Python list for each column and returns one sequence for each output column.
    """
    out_type = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for whole in batches:
            for batch in pieces(whole, limit):
                got = step(*(c.to_pylist() for c in batch.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(got[f.name], type=f.type) for f in out_type], schema=out_type)

    return df.mapInArrow(run, schema)


class Remembered(dict):
    """What has been worked out for words, by word, up to about ``MEMORY_BYTES``.

    Texts in scripts without spaces are words as long as themselves, so their number
    alone would bound nothing.
    """

    size = 0

    def make_room(self) -> bool:
        """Forget everything if it takes too much; returns whether it did."""
        full = self.size > MEMORY_BYTES
        if full:
            self.clear()
            self.size = 0
        return full

    def learn(self, found: dict[str, Sized | int], value_bytes: int | None = None) -> None:
        """Add what was found; values that have no length take ``value_bytes`` each."""
        self.update(found)
        values = sum(map(len, found.values())) if value_bytes is None else value_bytes * len(found)
        self.size += ENTRY_BYTES * len(found) + sum(map(len, found)) + values


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """An object that is made once in each Python worker and serves all tasks that run there."""
    held = sys.modules.setdefault("recontab_kept_by_worker", ModuleType("recontab_kept_by_worker")).__dict__
    if name not in held:
        held[name] = make()
    return held[name]


def keep_texts(df: DataFrame, text_col: str, start: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """The rows of ``df``, with all their columns, whose text the function keeps.

    ``start`` returns the function that gets a list of texts and says of each
    whether it stays.  Null texts are passed on as None, repeated rows are judged
    each, and an empty table stays empty.
    """
    place = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for whole in batches:
            for batch in pieces(whole, BATCH_BYTES // 4):  # all columns are held beside the work on the texts
                yield batch.filter(pa.array(step(batch.column(place).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(schema))
