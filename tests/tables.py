"""Build small table folders for tests.

Every row written here is made up for the tests; line contents imitate
delimited extracts.
"""
from __future__ import annotations

import datetime as dt
import uuid

FILES = "file_id long, side string, folder string, file_name string, size_bytes long, delivered_at timestamp"
LINES = "file_id long, line_no long, raw binary, loaded_at timestamp"
REQUESTS = ("request_id long, table_prefix string, left_file_id long, right_file_id long, delimiter string, "
            "exclude_columns array<int>, canonicalize boolean, lookup boolean, max_probe_rows long, "
            "scope string, requested_at timestamp")
CHECKS = ("check_id long, left_file_id long, left_line_no long, right_file_id long, right_line_no long, "
          "delimiter string, normalize boolean")
DROPS = "drop_id long, file_id long, field_index int, delimiter string, requested_at timestamp"

T0 = dt.datetime(2025, 1, 6, 8, 0, 0)


def lines_of(file_id: int, texts, encoding: str = "utf-8", start=T0):
    """Rows of one file: each text (str or bytes) becomes a line, numbered from 1."""
    out = []
    for i, t in enumerate(texts):
        raw = t if isinstance(t, (bytes, bytearray)) else t.encode(encoding)
        out.append((file_id, i + 1, bytearray(raw), start + dt.timedelta(seconds=i)))
    return out


def request(request_id, left, right, delimiter="!@#", exclude=None, canonicalize=False, lookup=True,
            cap=None, scope="overlap", prefix="T", at=T0):
    return (request_id, prefix, left, right, delimiter, exclude, canonicalize, lookup, cap, scope, at)


def write_tables(spark, tmp_path, files=(), lines=(), requests=(), checks=(), drops=()) -> str:
    root = str(tmp_path / f"tables-{uuid.uuid4().hex[:8]}")
    for name, schema, rows in [("extract_files", FILES, files), ("extract_lines", LINES, lines),
                               ("reconcile_requests", REQUESTS, requests), ("line_checks", CHECKS, checks),
                               ("field_drops", DROPS, drops)]:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
