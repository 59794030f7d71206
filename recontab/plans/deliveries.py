"""Jobs over whole deliveries: what is compared with what follows from the files themselves.

Names pair the files, their delivery times tell which one counts, and their text tells
whether fields are separated by ``!@#`` or are quoted CSV.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.functions.text import strip_ws, trim_cells
from recontab.operators import matching, metrics, prepare, values
from recontab.operators.files import table_name
from recontab.plans.workspace import workspace
from recontab.session import broadcast_if_small, finish_run, materialize, new_run
from recontab.sources.sinks import write_ordered_text

DELIMITER = "!@#"


def file_formats(lines: DataFrame) -> DataFrame:
    """The delimiter of each file and whether it has a line that is not blank: file_id, delimiter, has_data."""
    return lines.groupBy("file_id").agg(
        F.when(F.bool_or(F.col("line").contains(DELIMITER)), DELIMITER).otherwise(",").alias("delimiter"),
        F.bool_or("is_data").alias("has_data"))


def _sides(files: DataFrame, canonicalize: bool) -> DataFrame:
    """Sides to read whole: ``files`` has request_id, side, file_id and delimiter."""
    return files.select("request_id", "side", "file_id", "delimiter", F.lit(None).cast("array<int>").alias("exclude_columns"),
                        F.lit(canonicalize).alias("canonicalize"), F.lit(True).alias("lookup"),
                        F.lit(None).cast("long").alias("max_probe_rows"), F.lit("all").alias("scope"))


def reconcile_all_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair source and target extracts by file name and compare each pair, without any requests.

    For each name and side the latest delivery counts that has a line which is not blank.  The
    last field, a load stamp, is left out; cells are trimmed and canonicalised.  Writes the
    summary and, for each source file with any, the text of its rows that the target lacks.
    """
    ws = workspace(spark, tables_dir)
    formats = materialize(file_formats(ws.lines()), "file_formats")
    files = ws.table("extract_files").select(F.lower(strip_ws(F.col("file_name"))).alias("name"), "side", "file_id", "delivered_at")
    files = files.join(formats.where("has_data").select("file_id", F.lit(True).alias("usable")), "file_id", "left")
    newest = F.struct(F.coalesce(F.unix_micros("delivered_at"), F.lit(-(1 << 63))), "file_id")
    pairs = files.groupBy("name").agg(*(F.max(F.when(F.col("usable") & (F.col("side") == side), newest))["file_id"].alias(f"{side}_file_id")
                                        for side in ("source", "target")))
    pairs = materialize(pairs.withColumn("request_id", F.monotonically_increasing_id()), "file_pairs")
    both = pairs.where(F.col("source_file_id").isNotNull() & F.col("target_file_id").isNotNull())
    sides = both.select("request_id", F.lit("left").alias("side"), F.col("source_file_id").alias("file_id")).unionByName(
        both.select("request_id", F.lit("right").alias("side"), F.col("target_file_id").alias("file_id")))
    sides = materialize(_sides(sides.join(formats, "file_id"), canonicalize=True), "delivery_sides")

    rows = materialize(prepare.extract_rows(ws.lines(), sides), "delivery_rows")
    kept = F.slice("keep", 1, F.greatest(F.size("keep") - 1, F.lit(0)))
    stats = prepare.scan_stats(rows, sides).withColumn("keep", kept).withColumn("w_prep", F.size("keep"))
    stats = materialize(stats, "delivery_stats")
    options = sides.where(F.col("side") == "left").drop("side", "file_id")
    requests = both.select("request_id", F.lit(None).cast("string").alias("table_prefix"), F.col("source_file_id").alias("left_file_id"),
                           F.col("target_file_id").alias("right_file_id"), F.lit(None).cast("timestamp").alias("requested_at"))
    info = materialize(matching.request_info(requests.join(options, "request_id"), stats), "delivery_facts")
    prepared = materialize(prepare.prepare_cells(prepare.excluded_cells(rows, stats)), "delivery_prepared")
    counts = matching.match_counts(matching.fingerprint_tallies(prepared, info))
    found = matching.summarize(info, counts).select(
        "request_id", F.col("status").alias("_status"), "n1", "n2", "n_found", "n_missing", (F.col("n2") - F.col("n_right_found")).alias("n_extra"), "similarity")
    status = F.when(F.col("source_file_id").isNull(), "no_source").when(F.col("target_file_id").isNull(), "no_target").otherwise(F.col("_status"))
    figures = {"n_source": "n1", "n_target": "n2", "n_found": "n_found", "n_missing": "n_missing", "n_extra": "n_extra", "similarity": "similarity"}
    summary = materialize(pairs.join(found, "request_id", "left").select(
        "name", "source_file_id", "target_file_id", status.alias("status"),
        *(F.when(F.col("_status") == "compared", F.col(c)).alias(name) for name, c in figures.items())), "delivery_summary")

    out = new_run(spark, "reconcile_all_deliveries", tables_dir, out_dir)
    missing = metrics.unmatched_export_rows(materialize(matching.classify_rows(prepared, info), "delivery_statuses"))
    missing = missing.join(broadcast_if_small(both.select("request_id", "source_file_id")), "request_id")
    write_ordered_text(missing, f"{out}/missing", "source_file_id", "line_no", "content")
    summary.write.parquet(f"{out}/summary")
    finish_run(spark, out)
    return summary


def column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the values at each position of a delivery changed since the previous one of the same table."""
    ws = workspace(spark, tables_dir)
    files = ws.table("extract_files").where("delivered_at is not null")
    formats = file_formats(ws.lines()).join(files.select("file_id"), "file_id", "left_semi")
    sides = materialize(_sides(formats.select(F.col("file_id").alias("request_id"), F.lit("left").alias("side"), "file_id", "delimiter"),
                               canonicalize=False), "drift_sides")
    rows = materialize(prepare.extract_rows(ws.lines(), sides), "drift_rows")
    stats = materialize(prepare.scan_stats(rows, sides).where("ok and n > 0"), "drift_stats")
    known = files.select("file_id", "side", table_name(F.col("file_name")).alias("table_name"), "delivered_at")
    pairs = materialize(values.previous_deliveries(known.join(stats.select("file_id"), "file_id", "left_semi")), "drift_pairs")
    trimmed = prepare.excluded_cells(rows, stats).select(F.col("request_id").alias("file_id"), trim_cells(F.col("cells")).alias("cells"))
    return values.column_drift(trimmed, stats.select("file_id", "n", "w"), pairs)
