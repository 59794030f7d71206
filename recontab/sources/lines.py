"""The lines store: decoded, de-duplicated, numbered physical lines of extract files.

Input is a table of raw lines ``(file_id, line_no, raw binary, loaded_at)`` in
which a chunk may have been loaded twice.  Output rows are one per distinct
``(file_id, line_no)`` with the decoded text, and data rows (lines that are not
blank) carry ``pos``: their 0-based rank among the file's data lines.

Decoding is decided per whole file: UTF-8 when every line of the file is valid
UTF-8, otherwise Latin-1 (each byte one code point).  A leading U+FEFF is
removed from the file's lowest line and one trailing carriage return from
every line.

Scale notes.  A single file may hold a third of all lines, so nothing here
groups a whole file into one task.  Lines are cut into blocks of
``block_size`` consecutive line numbers; one shuffle on ``(file_id, block)``
removes repeated loads and ranks data lines inside each block under both
candidate encodings.  That table is written once.  Small per-file and
per-block aggregates (partial aggregation, so hot files are cheap) then pick
the encoding and give each block its starting offset; ``pos`` is offset plus
rank in block, attached through broadcast joins of those small tables.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab.functions.text import is_blank
from recontab.session import broadcast_if_small, materialize

BLOCK_SIZE = 1 << 16

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def _flags(df: DataFrame) -> DataFrame:
    """Facts of each line in both candidate encodings.

    Only lines with bytes beyond ASCII are decoded as Latin-1: the others are the same text in both.
    """
    text = F.col("raw").cast("string")
    valid = F.is_valid_utf8(text)
    utf = F.when(valid, text)
    ascii_only = valid & (F.char_length(text) == F.octet_length("raw"))
    mark = text.startswith("\ufeff")
    return df.select(
        "file_id", "line_no", "block", "raw", "loaded_at",
        valid.alias("valid"),
        F.when(valid, ~is_blank(utf)).alias("data_u"),
        F.when(valid, ~is_blank(F.when(mark, F.regexp_replace(utf, "\\A\\x{FEFF}", "")).otherwise(utf))).alias("data_u_nobom"),
        (~is_blank(F.when(ascii_only, text).otherwise(F.decode("raw", LATIN1)))).alias("data_l"),
        F.octet_length("raw").alias("raw_len"),
        text.endswith("\r").alias("has_cr"),
        mark.alias("bom_bytes"),
    )


def number_blocks(raw_lines: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """De-duplicate repeated loads and rank data lines within line-number blocks.

    One shuffle, on (file_id, block); both windows reuse that partitioning.
    """
    src = (raw_lines.select("file_id", "line_no", "raw", "loaded_at")
           .withColumn("block", F.floor(F.col("line_no") / F.lit(block_size)).cast("long"))
           .repartition("file_id", "block"))
    copies = Window.partitionBy("file_id", "block", "line_no").orderBy("loaded_at")
    first = (src.withColumn("_copy", F.row_number().over(copies))
             .where(F.col("_copy") == 1).drop("_copy"))
    flagged = _flags(first)
    before = (Window.partitionBy("file_id", "block").orderBy("line_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    return flagged.select(
        "*",
        F.coalesce(F.sum(F.col("data_u").cast("int")).over(before), F.lit(0)).cast("long").alias("rank_u"),
        F.coalesce(F.sum(F.col("data_l").cast("int")).over(before), F.lit(0)).cast("long").alias("rank_l"),
    )


def file_facts(blocks: DataFrame) -> DataFrame:
    """One row per file: encoding choice and whole-file counts."""
    first = F.min_by(F.struct("bom_bytes", "data_u", "data_u_nobom", "line_no"), "line_no")
    agg = blocks.groupBy("file_id").agg(
        F.bool_and("valid").alias("all_valid"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("valid")).alias("n_invalid_lines"),
        F.count_if("has_cr").alias("n_cr"),
        F.sum(F.col("raw_len") + 1).alias("loaded_bytes"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        first.alias("first"),
    )
    utf8 = F.col("all_valid")
    return agg.select(
        "file_id",
        F.when(utf8, F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        "n_lines", "n_invalid_lines", "n_cr", "loaded_bytes", "first_loaded", "last_loaded",
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.bom_bytes").alias("has_bom"),
        # A UTF-8 first line holding only a byte-order mark and whitespace was
        # ranked as data but is blank once the mark is removed.
        F.when(utf8 & F.col("first.data_u") & ~F.col("first.data_u_nobom"), F.lit(1))
        .otherwise(F.lit(0)).cast("long").alias("bom_adjust"),
    )


def block_offsets(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Per (file_id, block): number of data lines in earlier blocks of the file."""
    counts = blocks.groupBy("file_id", "block").agg(
        F.count_if("data_u").alias("cu"), F.count_if("data_l").alias("cl"))
    enc = files.select("file_id", "encoding")
    per_file = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cnt = F.when(F.col("encoding") == UTF8, F.col("cu")).otherwise(F.col("cl"))
    return (counts.join(enc, "file_id")
            .select("file_id", "block", F.coalesce(F.sum(cnt).over(per_file), F.lit(0)).cast("long").alias("offset")))


@dataclass
class LineStore:
    """Materialised line blocks plus the small per-file and per-block tables."""

    blocks: DataFrame
    files: DataFrame
    offsets: DataFrame

    def decoded(self) -> DataFrame:
        """One row per distinct (file_id, line_no) with decoded text and ``pos``.

        Columns: file_id, line_no, line, encoding, is_data, pos, raw_len,
        has_cr, valid, loaded_at.
        """
        files = broadcast_if_small(self.files.select("file_id", "encoding", "first_line_no", "bom_adjust"))
        offsets = broadcast_if_small(self.offsets)
        df = self.blocks.join(files, "file_id").join(offsets, ["file_id", "block"])
        utf8 = F.col("encoding") == UTF8
        is_first = F.col("line_no") == F.col("first_line_no")
        raw = F.when(F.col("has_cr"), F.substr("raw", F.lit(1), F.col("raw_len") - 1)).otherwise(F.col("raw"))
        utf8_text = raw.cast("string")
        text = (F.when(~utf8, F.decode(raw, LATIN1))
                .when(is_first, F.regexp_replace(utf8_text, "\\A\\x{FEFF}", "")).otherwise(utf8_text))
        is_data = F.when(utf8, F.when(is_first, F.col("data_u_nobom")).otherwise(F.col("data_u"))) \
            .otherwise(F.col("data_l"))
        rank = F.when(utf8, F.col("rank_u") - F.when(is_first, 0).otherwise(F.col("bom_adjust"))) \
            .otherwise(F.col("rank_l"))
        return df.select(
            "file_id", "line_no", text.alias("line"), "encoding",
            is_data.alias("is_data"),
            F.when(is_data, F.col("offset") + rank).alias("pos"),
            "raw_len", "has_cr", "valid", "loaded_at",
        )


def build_line_store(raw_lines: DataFrame, block_size: int = BLOCK_SIZE) -> LineStore:
    """Number and write the lines once; the per-file and per-block tables follow."""
    blocks = materialize(number_blocks(raw_lines, block_size), "line_blocks")
    files = materialize(file_facts(blocks), "file_facts")
    offsets = materialize(block_offsets(blocks, files), "block_offsets")
    return LineStore(blocks, files, offsets)
