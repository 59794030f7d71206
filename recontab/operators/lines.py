"""Line-level tools over decoded lines (file_id, line_no, line).

These are the file-cleaning steps: remove repeated lines, cut one field from
every line, preview a file, fetch given lines and compare two lines.  All of
them group by small keys with partial aggregation or join against small
request tables, so a file holding most of the lines is still processed by
many tasks.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab.functions.numbers import normalize_cells
from recontab.functions.text import fingerprint, join_cells, split_literal, strip_ws, trim_cells
from recontab.session import broadcast_if_small


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence (lowest line_no) of each exact line text per file.

    ``groupBy(file_id, line)`` combines map-side, so a text repeated millions
    of times (blank lines) costs one buffer per task, not one task.
    """
    return lines.groupBy("file_id", "line").agg(F.min("line_no").alias("line_no")) \
        .select("file_id", "line_no", "line")


def dedup_stats(lines: DataFrame) -> DataFrame:
    """Per file: distinct line texts and how many lines dedup_lines removes."""
    per_text = lines.groupBy("file_id", "line").agg(F.count(F.lit(1)).alias("_c"))
    return per_text.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_unique"),
        (F.sum("_c") - F.count(F.lit(1))).alias("n_removed"))


def first_lines(lines: DataFrame) -> DataFrame:
    """Per file: the line with the lowest line_no (partial aggregation)."""
    return lines.groupBy("file_id").agg(F.min_by("line", "line_no").alias("first_line"))


def valid_field_drops(drops: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop requests whose field lies within the width of the file's first line."""
    width = F.size(split_literal(strip_ws(F.col("first_line")), F.col("delimiter")))
    return (drops.join(first_lines(lines), "file_id")
            .where((F.col("field_index") >= 0) & (F.col("field_index") < width))
            .select("drop_id", "file_id", "field_index", "delimiter"))


def cut_field(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Each line of each (valid) drop's file without the requested field.

    Lines are stripped and split literally; a line too short to have the
    field passes through stripped.
    """
    small = broadcast_if_small(drops)
    rows = lines.join(small, "file_id")
    pieces = split_literal(strip_ws(F.col("line")), F.col("delimiter"))
    kept = F.filter(pieces, lambda x, i: i != F.col("field_index"))
    return rows.select("drop_id", "line_no", join_cells(kept, F.col("delimiter")).alias("line"))


def preview_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every file, stripped (limit applied per task first)."""
    w = Window.partitionBy("file_id").orderBy("line_no")
    return (lines.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("file_id", F.col("rank").cast("int"), "line_no", strip_ws(F.col("line")).alias("line")))


def field_profile(lines: DataFrame, file_delims: DataFrame) -> DataFrame:
    """Per (file, delimiter): field count of the first line and number of lines."""
    per_file = lines.groupBy("file_id").agg(
        F.min_by("line", "line_no").alias("first_line"), F.count(F.lit(1)).alias("n_lines"))
    df = per_file.join(broadcast_if_small(file_delims), "file_id")
    return df.select("file_id", "delimiter",
                     F.size(split_literal(strip_ws(F.col("first_line")), F.col("delimiter"))).cast("int").alias("n_fields"),
                     "n_lines")


def requested_lines(checks: DataFrame) -> DataFrame:
    """Distinct (file_id, line_no) pairs named by line checks; unusable numbers dropped."""
    left = checks.select(F.col("left_file_id").alias("file_id"), F.col("left_line_no").alias("line_no"))
    right = checks.select(F.col("right_file_id").alias("file_id"), F.col("right_line_no").alias("line_no"))
    return (left.unionByName(right).where(F.col("file_id").isNotNull() & (F.col("line_no") >= 1))
            .distinct())


def line_lookup(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """The requested lines that exist, each once, decoded and not stripped."""
    wanted = broadcast_if_small(requested_lines(checks))
    return lines.join(wanted, ["file_id", "line_no"], "left_semi").select("file_id", "line_no", "line")


def _line_fields(line, delim, normalize):
    fields = trim_cells(split_literal(strip_ws(line), delim))
    return F.when(normalize, normalize_cells(fields)).otherwise(fields)


def compare_line_pairs(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """For each check: both lines, their cleaned fields, digests and whether they agree."""
    found = line_lookup(lines, checks)
    left = found.select(F.col("file_id").alias("left_file_id"), F.col("line_no").alias("left_line_no"),
                        F.col("line").alias("left_line"))
    right = found.select(F.col("file_id").alias("right_file_id"), F.col("line_no").alias("right_line_no"),
                         F.col("line").alias("right_line"))
    df = (checks.join(left, ["left_file_id", "left_line_no"], "left")
          .join(right, ["right_file_id", "right_line_no"], "left"))
    lf = F.when(F.col("left_line").isNotNull(),
                _line_fields(F.col("left_line"), F.col("delimiter"), F.col("normalize")))
    rf = F.when(F.col("right_line").isNotNull(),
                _line_fields(F.col("right_line"), F.col("delimiter"), F.col("normalize")))
    out = df.select("check_id", "left_line", "right_line", lf.alias("left_fields"), rf.alias("right_fields"))
    ld = F.when(F.col("left_fields").isNotNull(), fingerprint(F.col("left_fields")))
    rd = F.when(F.col("right_fields").isNotNull(), fingerprint(F.col("right_fields")))
    return out.select("*", ld.alias("left_digest"), rd.alias("right_digest")).withColumn(
        "equal", F.when(F.col("left_digest").isNotNull() & F.col("right_digest").isNotNull(),
                        F.col("left_digest") == F.col("right_digest")))
