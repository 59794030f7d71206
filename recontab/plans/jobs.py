"""Jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame.

The folder holds Parquet tables: ``extract_files``, ``extract_lines``,
``reconcile_requests``, ``line_checks`` and ``field_drops``.  Jobs that share
steps share them through the folder's Workspace.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.functions.numbers import normalize_cells
from recontab.functions.text import canonicalize_cells, strip_ws, trim_cells
from recontab.operators import analysis, approx, compare, matching, metrics, prepare, profiles, records, values
from recontab.operators import files as files_ops
from recontab.operators import lines as lines_ops
from recontab.operators import repair as repair_ops
from recontab.plans.workspace import workspace
from recontab.session import broadcast_if_small, finish_run, materialize, new_run, write_keyed_parquet
from recontab.sources.sinks import write_ordered_text


# -- scans -----------------------------------------------------------------

def scan_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the decoded physical lines of every file, blank lines included, as a table keyed by file and line number."""
    lines = workspace(spark, tables_dir).lines().select("file_id", "line_no", "line")
    out = new_run(spark, "scan_lines", tables_dir, out_dir)
    lines.write.parquet(out)
    finish_run(spark, out)
    return spark.read.schema(lines.schema).parquet(out)


def scan_encoding_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: UTF-8 when every line is valid UTF-8, else ISO-8859-1."""
    files = workspace(spark, tables_dir).line_store().files
    return files.select("file_id", "encoding", "n_lines", "n_invalid_lines", "has_bom")


def _scanned(spark, tables_dir, variant="plain"):
    ws = workspace(spark, tables_dir)
    cells = prepare.scanned_cells(ws.rows(variant), ws.stats(variant))
    return cells.join(ws.both_ids(), "request_id", "left_semi")


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's two extracts as positional tables of string cells."""
    return _scanned(spark, tables_dir).select("request_id", "side", "pos", "cells", "ok")


# -- preparation -----------------------------------------------------------

def exclude_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned cells without the request's excluded positions, renumbered from 0."""
    ws = workspace(spark, tables_dir)
    ex = prepare.excluded_cells(ws.rows(), ws.stats()).join(ws.both_ids(), "request_id", "left_semi")
    return ex.select("request_id", "side", "pos", "cells")


def _trimmed(spark, tables_dir):
    return _scanned(spark, tables_dir).select(
        "request_id", "side", "pos", trim_cells(F.col("cells")).alias("cells"))


def trim_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned cells with leading and trailing whitespace stripped."""
    return _trimmed(spark, tables_dir)


def canonicalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed cells canonicalised, for requests that ask for it."""
    ws = workspace(spark, tables_dir)
    canon_ids = ws.requests().where("canonicalize").select("request_id")
    return (_trimmed(spark, tables_dir).join(canon_ids, "request_id", "left_semi")
            .select("request_id", "side", "pos", canonicalize_cells(F.col("cells")).alias("cells")))


def normalize_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed cells with number-like values rewritten as plain numbers."""
    return _trimmed(spark, tables_dir).select(
        "request_id", "side", "pos", normalize_cells(F.col("cells")).alias("cells"))


def _prepared(spark, tables_dir, variant="plain"):
    ws = workspace(spark, tables_dir)
    return ws.prepared(variant).join(ws.both_ids(), "request_id", "left_semi")


def prepare_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows of every request with both files: cells and content."""
    return _prepared(spark, tables_dir).select("request_id", "side", "pos", "cells", "content")


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 digest of each prepared row."""
    return _prepared(spark, tables_dir).select("request_id", "side", "pos", "fingerprint")


# -- matching ----------------------------------------------------------------

def classify_rows_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every prepared row of every compared request."""
    return workspace(spark, tables_dir).statuses().select(
        "request_id", "side", "pos", "status", "is_surplus", "content")


def content_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request side, each distinct fingerprint with all its positions."""
    return matching.content_index(_prepared(spark, tables_dir))


def match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.match_rows(workspace(spark, tables_dir).statuses())


def unmatched_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.unmatched_left(workspace(spark, tables_dir).statuses())


def matched_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.matched_right(workspace(spark, tables_dir).statuses())


def unmatched_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.unmatched_right(workspace(spark, tables_dir).statuses())


def surplus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return matching.surplus_rows(_prepared(spark, tables_dir), ws.stats())


# -- metrics -------------------------------------------------------------------

def compare_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.compare_row_counts(workspace(spark, tables_dir).info())


def duplication_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    stats = ws.stats().join(ws.both_ids(), "request_id", "left_semi")
    return metrics.duplication_profile(_prepared(spark, tables_dir), stats)


def similarity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.similarity_score(workspace(spark, tables_dir).summary())


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.match_coverage(workspace(spark, tables_dir).statuses())


def compare_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return metrics.compare_schemas(ws.stats(), ws.both_ids())


def sample_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sample_unmatched(workspace(spark, tables_dir).statuses())


def export_unmatched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a request exports as unmatched (over the cap, then missing), numbered."""
    return metrics.unmatched_export_rows(workspace(spark, tables_dir).statuses())


# -- summaries -----------------------------------------------------------------

def summary_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reconciliation summary per request, end to end from raw lines."""
    return workspace(spark, tables_dir).summary("plain")


_SHORT = ["request_id", "status", "n1", "n2", "n_found", "n_missing", "similarity"]


def reconcile_with_number_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries where cells are number-normalised after trimming."""
    return workspace(spark, tables_dir).summary("numbers").select(*_SHORT)


def reconcile_after_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries where every line is repaired of mojibake before splitting."""
    return workspace(spark, tables_dir).summary("repaired").select(*_SHORT)


# -- line tools ----------------------------------------------------------------

def _lines(spark, tables_dir):
    return workspace(spark, tables_dir).lines()


def dedup_lines_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's lines without later exact repeats."""
    return lines_ops.dedup_lines(_lines(spark, tables_dir))


def dedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_ops.dedup_stats(_lines(spark, tables_dir))


def drop_field_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid field drop request, the file's lines with that field removed."""
    ws = workspace(spark, tables_dir)
    lines = ws.lines()
    drops = lines_ops.valid_field_drops(ws.table("field_drops"), lines)
    return lines_ops.cut_field(lines, drops)


def clean_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines removed, then the requested field cut, per drop request."""
    ws = workspace(spark, tables_dir)
    lines = ws.lines()
    drops = lines_ops.valid_field_drops(ws.table("field_drops"), lines)
    return lines_ops.cut_field(lines_ops.dedup_lines(lines), drops)


def preview_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_ops.preview_lines(_lines(spark, tables_dir))


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    delims = ws.table("field_drops").select("file_id", "delimiter").distinct()
    return lines_ops.field_profile(ws.lines(), delims)


def line_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return lines_ops.line_lookup(ws.lines(), ws.table("line_checks"))


def compare_line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return lines_ops.compare_line_pairs(ws.lines(), ws.table("line_checks"))


# -- file checks -----------------------------------------------------------------

def extract_manifest(spark: SparkSession, tables_dir: str, prefix: str = "", max_mb: float = 500) -> DataFrame:
    return files_ops.extract_manifest(workspace(spark, tables_dir).table("extract_files"), prefix, max_mb)


def pair_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return files_ops.pair_extracts(ws.requests(), ws.table("extract_files"))


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_ops.delivery_lateness(workspace(spark, tables_dir).table("extract_files"))


def latest_delivery_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_ops.latest_delivery_per_table(workspace(spark, tables_dir).table("extract_files"))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_ops.resent_files(workspace(spark, tables_dir).table("extract_files"))


def orphan_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_ops.orphan_extracts(workspace(spark, tables_dir).table("extract_files"))


def size_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return files_ops.size_consistency(ws.table("extract_files"), ws.line_store().files)


def late_loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = workspace(spark, tables_dir).line_store()
    return files_ops.late_loaded_lines(store.blocks, store.files)


def duplicate_load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_ops.duplicate_load_rows(workspace(spark, tables_dir).table("extract_lines"))


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    width = (ws.stats().where((F.col("side") == "left") & (F.col("n") > 0))
             .join(ws.both_ids(), "request_id", "left_semi").select("request_id", "w"))
    return files_ops.request_validation(ws.requests(), ws.table("extract_files"), width)


def file_encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return repair_ops.file_encoding_report(ws.lines(), ws.line_store().files)


# -- profiles --------------------------------------------------------------------

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.column_profile(_prepared(spark, tables_dir))


def trim_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    ex = prepare.excluded_cells(ws.rows(), ws.stats()).join(ws.both_ids(), "request_id", "left_semi")
    return profiles.trim_impact(ex)


def number_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.number_format_profile(_trimmed(spark, tables_dir))


def field_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return profiles.field_count_histogram(ws.rows().join(ws.both_ids(), "request_id", "left_semi"))


def _file_delims(ws):
    return profiles.file_delimiters(ws.requests(), ws.table("field_drops"))


def validate_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the kinds of bad lines of each file; write the report and the over-long lines, which make a file invalid."""
    ws = workspace(spark, tables_dir)
    report = materialize(profiles.validate_extracts(ws.lines(), _file_delims(ws)), "validate_extracts")
    out = new_run(spark, "validate_extracts", tables_dir, out_dir)
    too_long = quarantine_rows(spark, tables_dir).where(F.col("reason") == "long")
    write_ordered_text(too_long, out + "/quarantined", "file_id", "line_no", "line")
    report.write.parquet(out + "/report")
    finish_run(spark, out)
    return report


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return profiles.quarantine_bad_lines(ws.lines(), _file_delims(ws))


# -- analysis --------------------------------------------------------------------

def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.key_conflicts(_prepared(spark, tables_dir))


def cell_diff_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return analysis.cell_diff_by_key(_prepared(spark, tables_dir), ws.info())


def near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return analysis.near_matches(ws.statuses(), ws.prepared())


def top_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.top_repeated_rows(_prepared(spark, tables_dir))


def canonicalization_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    ex = prepare.excluded_cells(ws.rows(), ws.stats()).join(ws.both_ids(), "request_id", "left_semi") \
        .where("canonicalize")
    return analysis.canonicalization_collisions(ex.select("request_id", "side", trim_cells(F.col("cells")).alias("cells"), "delimiter"))


def fingerprint_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.fingerprint_collisions(_prepared(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return analysis.delivery_drift(ws.table("extract_files"), ws.lines(),
                                   files_ops.table_name(F.col("file_name")))


def similarity_by_table_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table name and ISO week of request: requests, compared ones and their similarity."""
    ws = workspace(spark, tables_dir)
    df = ws.summary().join(ws.requests().select("request_id", "table_prefix", "requested_at"), "request_id")
    days = F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int")
    monday = F.date_add(F.lit("1970-01-01").cast("date"), days - F.pmod(days + 3, F.lit(7)))
    compared = F.col("status") == "compared"
    return df.groupBy(F.lower(strip_ws(F.col("table_prefix"))).alias("table_name"), monday.alias("week")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(compared).alias("n_compared"),
        F.avg(F.when(compared, F.col("similarity"))).alias("mean_similarity"),
        F.min(F.when(compared, F.col("similarity"))).alias("min_similarity"))


# -- repair ----------------------------------------------------------------------

def repair_encoding_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_ops.repair_encoding(_lines(spark, tables_dir))


def repair_encoding_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_ops.repair_encoding_fixpoint(_lines(spark, tables_dir))


# -- estimates -------------------------------------------------------------------

def _ok_sides(ws):
    return ws.stats().where("ok").join(ws.both_ids(), "request_id", "left_semi")


def approx_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return approx.approx_distinct_rows(_prepared(spark, tables_dir), _ok_sides(ws))


def approx_duplication_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return approx.approx_duplication_profile(_prepared(spark, tables_dir), _ok_sides(ws))


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_column_cardinality(_prepared(spark, tables_dir))


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_line_length_quantiles(workspace(spark, tables_dir).line_store().blocks)


def approx_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace(spark, tables_dir)
    return approx.approx_similarity(ws.prepared(), ws.info())


def sample_rows_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sample_rows_for_review(workspace(spark, tables_dir).statuses())


# -- writers -----------------------------------------------------------------------

def write_delimited_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's prepared left rows as delimited text lines, numbered pos + 1."""
    ws = workspace(spark, tables_dir)
    left = _prepared(spark, tables_dir).where(F.col("side") == "left")
    return left.select("request_id", (F.col("pos") + 1).alias("line_no"), F.col("content").alias("line"))


# -- jobs that write their results -------------------------------------------------
#
# Each takes an optional output folder; by default it writes under the
# checkpoint folder.  Every run writes to a new folder in it (see
# ``session.new_run`` and ``session.latest_run``) and returns the rows it wrote.


def write_delimited(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each request's prepared left rows as headerless delimited UTF-8 text, in order."""
    rows = materialize(write_delimited_rows(spark, tables_dir), "write_delimited")
    finish_run(spark, write_ordered_text(rows, new_run(spark, "write_delimited", tables_dir, out_dir), "request_id", "line_no", "line"))
    return rows


def export_unmatched(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write, per request with any, the content of capped then missing left rows."""
    rows = materialize(export_unmatched_rows(spark, tables_dir), "export_unmatched")
    finish_run(spark, write_ordered_text(rows, new_run(spark, "export_unmatched", tables_dir, out_dir), "request_id", "line_no", "content"))
    return rows


def dedup_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each file without later exact repeats of a line."""
    rows = materialize(dedup_lines_rows(spark, tables_dir), "dedup_lines")
    finish_run(spark, write_ordered_text(rows, new_run(spark, "dedup_lines", tables_dir, out_dir), "file_id", "line_no", "line"))
    return rows


def drop_field(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write, per valid drop request, the file with the field cut (invalid requests write nothing)."""
    rows = materialize(drop_field_rows(spark, tables_dir), "drop_field")
    finish_run(spark, write_ordered_text(rows, new_run(spark, "drop_field", tables_dir, out_dir), "drop_id", "line_no", "line"))
    return rows


def clean_extract_report(rows: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop request: lines kept by the dedup step and lines it removed."""
    ws = workspace(spark, tables_dir)
    drops = lines_ops.valid_field_drops(ws.table("field_drops"), ws.lines())
    totals = ws.line_store().files.select("file_id", "n_lines")
    kept = rows.groupBy("drop_id").agg(F.count(F.lit(1)).alias("n_kept"))
    return (drops.join(totals, "file_id").join(kept, "drop_id", "left")
            .select("drop_id", "file_id", F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
                    (F.col("n_lines") - F.coalesce("n_kept", F.lit(0))).alias("n_removed")))


def clean_extract_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dedup then cut the field, writing one cleaned file per drop request and a report."""
    rows = materialize(clean_extract_rows(spark, tables_dir), "clean_extract_files")
    out = new_run(spark, "clean_extract_files", tables_dir, out_dir)
    write_ordered_text(rows, out + "/files", "drop_id", "line_no", "line")
    write_keyed_parquet(clean_extract_report(rows, spark, tables_dir), out + "/report", "drop_id")
    finish_run(spark, out)
    return rows


def repair_encoding(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each file's repaired lines as UTF-8."""
    rows = materialize(repair_encoding_rows(spark, tables_dir), "repair_encoding")
    finish_run(spark, write_ordered_text(rows, new_run(spark, "repair_encoding", tables_dir, out_dir), "file_id", "line_no", "line"))
    return rows


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write lines of the wrong shape apart from the good data lines."""
    ws = workspace(spark, tables_dir)
    bad = materialize(quarantine_rows(spark, tables_dir), "quarantine_bad_lines")
    out = new_run(spark, "quarantine_bad_lines", tables_dir, out_dir)
    delims = _file_delims(ws)
    good = (ws.lines().where("is_data").join(delims, "file_id", "left_semi")
            .join(bad.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
            .select("file_id", "line_no", strip_ws(F.col("line")).alias("line")))
    write_ordered_text(bad, out + "/quarantined", "file_id", "line_no", "line")
    write_ordered_text(good, out + "/good", "file_id", "line_no", "line")
    finish_run(spark, out)
    return bad


def classify_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the row statuses of every compared request (one folder per request)."""
    rows = classify_rows_only(spark, tables_dir)
    out = write_keyed_parquet(rows, new_run(spark, "classify_rows", tables_dir, out_dir), "request_id")
    finish_run(spark, out)
    return spark.read.schema(rows.schema).parquet(out).select(rows.columns)


def reconcile_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile every request: write statuses, unmatched exports and summaries.

    Outputs under the folder: ``statuses/`` and ``summary/`` (Parquet, one
    folder per request) and ``unmatched/`` (text, one folder per request that
    has unmatched rows).
    """
    out = new_run(spark, "reconcile_summary", tables_dir, out_dir)
    summary = materialize(summary_only(spark, tables_dir), "reconcile_summary")
    write_keyed_parquet(classify_rows_only(spark, tables_dir), out + "/statuses", "request_id")
    write_ordered_text(export_unmatched_rows(spark, tables_dir), out + "/unmatched", "request_id", "line_no", "content")
    write_keyed_parquet(summary, out + "/summary", "request_id")
    finish_run(spark, out)
    return summary


def scan_quoted_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-delimited request sides parsed with CSV quoting."""
    from recontab.sources.csv import scan_quoted_csv as scan
    ws = workspace(spark, tables_dir)
    return scan(ws.lines(), ws.sides())


# -- whole comparisons, whatever a request says of lookup, caps and scope ----------

def _excluded(ws) -> DataFrame:
    return prepare.excluded_cells(ws.rows(), ws.stats()).join(ws.both_ids(), "request_id", "left_semi")


def target_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows to insert into and delete from each target extract so that it holds the source's records."""
    ws = workspace(spark, tables_dir)
    return compare.target_corrections(ws.prepared(), _scanned(spark, tables_dir), compare.comparable(ws.stats()))


def explain_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each left row, the lightest cleaning under which some right row equals it."""
    ws = workspace(spark, tables_dir)
    return compare.explain_matches(_excluded(ws), compare.comparable(ws.stats()))


def reconcile_by_key(spark: SparkSession, tables_dir: str, key_position: int = 0) -> DataFrame:
    """Each key of either side as equal, changed, missing or extra, with its changed cells."""
    ws = workspace(spark, tables_dir)
    return compare.reconcile_by_key(ws.prepared(), compare.comparable(ws.stats()), key_position)


def _both_scanned(ws) -> DataFrame:
    """Trimmed cells of requests whose sides both scanned."""
    sides = ws.stats().groupBy("request_id").agg(F.bool_and("ok").alias("ok"), F.count(F.lit(1)).alias("sides"))
    both = broadcast_if_small(sides.where("ok and sides = 2").select("request_id"))
    return _excluded(ws).join(both, "request_id", "left_semi").select("request_id", "side", "pos", trim_cells(F.col("cells")).alias("cells"))


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, least and greatest of the numbers at each position of both sides."""
    return values.control_totals(_both_scanned(workspace(spark, tables_dir)))


def compare_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type of each position on both sides, and how many right cells break the left one."""
    ws = workspace(spark, tables_dir)
    return values.compare_typed_tables(_both_scanned(ws), ws.stats())


def rejoin_split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each file, put back together where a line break had split them."""
    ws = workspace(spark, tables_dir)
    return records.rejoin_split_records(ws.lines(), _file_delims(ws).where(F.col("delimiter") != ","))
