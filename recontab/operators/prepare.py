"""From numbered lines to prepared rows of each request side.

A request names a left (source) and right (target) file, a delimiter and
cleaning options.  Each side is scanned as a positional table of string
cells: data lines are split on the delimiter taken literally, the first data
row fixes the width, shorter rows are padded with NULL and a row longer than
the first fails the side.  Preparation then drops excluded positions,
strips whitespace from every cell and optionally canonicalises them; the
cells joined by the delimiter are the row's content and their MD5 its
fingerprint.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recontab.functions.encoding import repair_mojibake
from recontab.functions.numbers import normalize_cells
from recontab.functions.text import (
    canonicalize_cells, fingerprint, is_blank, join_cells, split_literal, strip_ws, trim_cells,
)
from recontab.operators.numbering import add_positions
from recontab.session import broadcast_if_small
from recontab.sources.csv import csv_records

REQUEST_OPTIONS = ["delimiter", "exclude_columns", "canonicalize", "lookup", "max_probe_rows", "scope"]


def request_sides(requests: DataFrame, both_only: bool = False) -> DataFrame:
    """One row per request side: (request_id, side, file_id, options...).

    The right side exists only when ``right_file_id`` is set; with
    ``both_only`` requests without a right file are left out entirely.
    """
    if both_only:
        requests = requests.where(F.col("right_file_id").isNotNull())
    opts = [F.col(c) for c in REQUEST_OPTIONS]
    left = requests.select("request_id", F.lit("left").alias("side"),
                           F.col("left_file_id").alias("file_id"), *opts)
    right = (requests.where(F.col("right_file_id").isNotNull())
             .select("request_id", F.lit("right").alias("side"),
                     F.col("right_file_id").alias("file_id"), *opts))
    return left.unionByName(right)


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Data lines after mojibake repair that are still data: file_id, line_no, line.

    Repair can turn a line blank (garbled no-break spaces), never a blank one
    into data: whitespace bytes are not UTF-8 lead bytes.
    """
    fixed = lines.where("is_data").select("file_id", "line_no", repair_mojibake(F.col("line")).alias("line"))
    return fixed.where(~is_blank(F.col("line")))


def number_repaired(repaired: DataFrame) -> DataFrame:
    """Positions of repaired data lines (read ``repaired`` twice: write it first)."""
    return add_positions(repaired, ["file_id"], "line_no")


def repaired_data_lines(lines: DataFrame) -> DataFrame:
    """Lines after mojibake repair, renumbered: repair can turn a line blank."""
    return number_repaired(repaired_lines(lines))


def split_rows(data_lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Split each side's data lines on its delimiter, literally.

    ``data_lines`` has file_id, pos, line_no, line (data lines only).
    Returns request_id, side, pos, line_no, fields.
    """
    small = broadcast_if_small(sides.select("request_id", "side", "file_id", "delimiter"))
    rows = data_lines.select("file_id", "pos", "line_no", "line").join(small, "file_id")
    return rows.select("request_id", "side", "pos", "line_no",
                       split_literal(strip_ws(F.col("line")), F.col("delimiter")).alias("fields"))


def extract_rows(lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Rows of every side, each read in its own format: request_id, side, pos, line_no, fields.

    Sides with the delimiter ``,`` are read as quoted CSV, where ``line_no`` is NULL and a
    file that ends inside quotes has NULL fields; the others are split literally.
    """
    split = split_rows(lines.where("is_data"), sides.where(F.col("delimiter") != ","))
    quoted = sides.where(F.col("delimiter") == ",").select("request_id", "side", "file_id")
    records = csv_records(lines, quoted.select("file_id").distinct())
    return split.unionByName(records.join(broadcast_if_small(quoted), "file_id").select(
        "request_id", "side", "pos", F.lit(None).cast("long").alias("line_no"), "fields"))


def scan_stats(rows: DataFrame, sides: DataFrame) -> DataFrame:
    """Per request side: rows, width of the first row, scan success, kept positions.

    An empty side has width 0 and scans successfully.  ``keep`` lists the
    positions that survive the request's exclusions (negative, repeated and
    out-of-range entries are ignored); ``w_prep`` is its length.
    """
    nf = F.size("fields")
    agg = rows.groupBy("request_id", "side").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(nf).alias("max_fields"),
        F.min_by(nf, "pos").alias("w"),
        F.bool_and(F.col("fields").isNotNull()).alias("read"),
    )
    st = sides.join(agg, ["request_id", "side"], "left")
    w = F.coalesce(F.col("w"), F.lit(0))
    excl = F.coalesce(F.array_compact("exclude_columns"), F.array().cast("array<int>"))
    keep = F.when(w > 0, F.filter(F.sequence(F.lit(0), w - 1), lambda i: ~F.array_contains(excl, i))) \
        .otherwise(F.array().cast("array<int>"))
    return st.select(
        "request_id", "side", "file_id", *REQUEST_OPTIONS,
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        w.alias("w"),
        F.coalesce(F.col("read") & (F.col("max_fields") <= w), F.lit(True)).alias("ok"),
        keep.alias("keep"),
        F.size(keep).alias("w_prep"),
    )


def scanned_cells(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Positional cells of every scanned row: w cells, NULL-padded; NULL when the side failed."""
    st = broadcast_if_small(stats.select("request_id", "side", "w", "ok"))
    cells = F.when(F.col("ok"), F.transform(F.sequence(F.lit(0), F.col("w") - 1),
                                            lambda i: F.get(F.col("fields"), i)))
    return rows.join(st, ["request_id", "side"]).select(
        "request_id", "side", "pos", "line_no", cells.alias("cells"), "ok")


def excluded_cells(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Cells at the kept positions, renumbered from 0; sides that failed are left out."""
    st = broadcast_if_small(stats.where("ok").select("request_id", "side", "keep", "delimiter", "canonicalize"))
    cells = F.transform(F.col("keep"), lambda i: F.get(F.col("fields"), i))
    return rows.join(st, ["request_id", "side"]).select(
        "request_id", "side", "pos", "line_no", cells.alias("cells"), "delimiter", "canonicalize")


def prepare_cells(excluded: DataFrame, normalize: bool = False) -> DataFrame:
    """Trim, optionally normalise numbers, canonicalise where requested; add content and fingerprint."""
    cells = trim_cells(F.col("cells"))
    if normalize:
        cells = normalize_cells(cells)
    out = excluded.withColumn("cells", cells)
    out = out.withColumn("cells", F.when(F.col("canonicalize"), canonicalize_cells(F.col("cells")))
                         .otherwise(F.col("cells")))
    return out.select(
        "request_id", "side", "pos", "line_no", "cells",
        join_cells(F.col("cells"), F.col("delimiter")).alias("content"),
        fingerprint(F.col("cells")).alias("fingerprint"),
    )
