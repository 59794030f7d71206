"""Deeper comparisons: key conflicts, per-cell differences, near matches,
repeated rows, information lost by canonicalisation, digest collisions and
drift between successive deliveries.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab.functions.text import canonicalize_cells, fingerprint, split_literal, strip_ws, trim_cells, join_cells
from recontab.session import broadcast_if_small


def key_conflicts(prepared: DataFrame) -> DataFrame:
    """Keys (cell 0) carried by rows with at least two distinct fingerprints."""
    df = prepared.where(F.size("cells") > 0).withColumn("key", F.col("cells")[0])
    agg = df.groupBy("request_id", "side", "key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fingerprint").alias("n_versions"))
    return agg.where(F.col("n_versions") >= 2)


def cell_diff_by_key(prepared: DataFrame, info: DataFrame) -> DataFrame:
    """Cell differences between the single left and single right row of a key.

    Keys are aggregated first (one row per key and side, combined map-side),
    so a key held by millions of rows never reaches the join.
    """
    eq = broadcast_if_small(info.where(F.col("ok1") & F.col("ok2") & (F.col("w1") == F.col("w2")) & (F.col("w1") > 0))
                            .select("request_id"))
    df = prepared.join(eq, "request_id", "left_semi").withColumn("key", F.col("cells")[0])
    one = df.groupBy("request_id", "side", "key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("pos").alias("pos"), F.any_value("cells").alias("cells")) \
        .where(F.col("_n") == 1)
    left = one.where(F.col("side") == "left").select("request_id", "key", F.col("pos").alias("left_pos"),
                                                     F.col("cells").alias("_l"))
    right = one.where(F.col("side") == "right").select("request_id", "key", F.col("pos").alias("right_pos"),
                                                       F.col("cells").alias("_r"))
    pairs = left.join(right, ["request_id", "key"])
    diffs = pairs.select("request_id", "key", "left_pos", "right_pos",
                         F.posexplode(F.arrays_zip(F.col("_l").alias("l"), F.col("_r").alias("r")))
                         .alias("position", "z"))
    return diffs.where(~F.col("z.l").eqNullSafe(F.col("z.r"))).select(
        "request_id", "key", F.col("position").cast("int"), "left_pos", "right_pos",
        F.col("z.l").alias("left_value"), F.col("z.r").alias("right_value"))


def _masked_keys(df: DataFrame) -> DataFrame:
    """One narrow row per (row, position j): request_id, pos, j, the cell at j
    and mkey, a SHA-256 digest of the other cells (cell j masked).

    Cells are length-prefixed (NULL written as 'N') so different cell lists
    never give the same text, and two rows share the digest for j exactly
    when they agree at every other position (NULL equal to NULL).
    """
    enc = F.transform(F.col("cells"), lambda x: F.coalesce(F.concat(F.length(x).cast("string"), F.lit(":"), x),
                                                           F.lit("N")))
    with_j = df.select("request_id", "pos", "cells", enc.alias("_enc"),
                       F.explode(F.sequence(F.lit(0), F.size("cells") - 1)).alias("j"))
    masked = F.transform(F.col("_enc"), lambda x, i: F.when(i == F.col("j"), F.lit("*")).otherwise(x))
    return with_j.select("request_id", "pos", "j", F.get(F.col("cells"), F.col("j")).alias("value"),
                         F.unhex(F.sha2(F.array_join(masked, ","), 256)).alias("mkey"))


def near_matches(statuses: DataFrame, prepared: DataFrame) -> DataFrame:
    """Right rows equal to a missing left row at every position but one.

    Each row is expanded once per position into a digest of its other cells
    and the one cell left out; rows that agree everywhere except position j
    share the digest for j, so candidates come from an equi-join of these
    narrow rows (no pairwise comparison, and whole rows are never shuffled
    per position).  A pair is kept when the cells at j differ.
    """
    wide = prepared.where(F.size("cells") >= 2)
    missing = statuses.where((F.col("side") == "left") & (F.col("status") == "missing")).select("request_id", "pos")
    left = _masked_keys(wide.where(F.col("side") == "left").join(missing, ["request_id", "pos"], "left_semi")) \
        .select("request_id", "pos", "j", "mkey", F.col("value").alias("left_value"))
    right_ids = missing.select("request_id").distinct()
    right = _masked_keys(wide.where(F.col("side") == "right").join(right_ids, "request_id", "left_semi")) \
        .select("request_id", F.col("pos").alias("right_pos"), "j", "mkey", F.col("value").alias("right_value"))
    pairs = left.join(right, ["request_id", "j", "mkey"])
    return pairs.where(~F.col("left_value").eqNullSafe(F.col("right_value"))).select(
        "request_id", "pos", "right_pos", F.col("j").cast("int").alias("position"), "left_value", "right_value")


def top_repeated_rows(prepared: DataFrame, n: int = 10) -> DataFrame:
    groups = prepared.groupBy("request_id", "side", "fingerprint").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(F.struct("pos", "content"), "pos").alias("_f")) \
        .where(F.col("n") >= 2)
    w = Window.partitionBy("request_id", "side").orderBy(F.col("n").desc(), F.col("fingerprint"))
    return (groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("request_id", "side", F.col("rank").cast("int"), "fingerprint", "n",
                    F.col("_f.pos").alias("first_pos"), F.col("_f.content").alias("content")))


def canonicalization_collisions(trimmed: DataFrame) -> DataFrame:
    """Canonical rows reached from two or more distinct trimmed rows.

    ``trimmed`` holds the request, side, trimmed cells and delimiter of each row.  A
    null cell counts as an empty one, so rows that differ only in that are equal.
    """
    cells = F.transform("cells", lambda c: F.coalesce(c, F.lit("")))
    both = trimmed.select("request_id", "side", "delimiter", cells.alias("_t"), canonicalize_cells(cells).alias("_c"))
    agg = both.groupBy("request_id", "side", "_c", "delimiter").agg(
        F.count_distinct("_t").alias("n_variants"), F.count(F.lit(1)).alias("n_rows"))
    return agg.where(F.col("n_variants") >= 2).select(
        "request_id", "side", join_cells(F.col("_c"), F.col("delimiter")).alias("canonical"),
        "n_variants", "n_rows")


def fingerprint_collisions(prepared: DataFrame) -> DataFrame:
    agg = prepared.groupBy("request_id", "side", "fingerprint").agg(F.count_distinct("cells").alias("n_variants"))
    return agg.where(F.col("n_variants") >= 2)


def delivery_drift(files: DataFrame, lines: DataFrame, table_name_col, delimiter: str = "!@#") -> DataFrame:
    """Each source delivery against the previous delivery of the same table.

    Rows are fingerprinted without their last field (the load stamp).  Sets of
    distinct fingerprints per file are compared through one grouping of
    (current file, fingerprint), tagged by which delivery holds it.
    """
    src = files.where((F.col("side") == "source") & F.col("delivered_at").isNotNull()) \
        .select("file_id", "delivered_at", table_name_col.alias("table_name"))
    w = Window.partitionBy("table_name").orderBy("delivered_at", "file_id")
    pairs = src.withColumn("previous_file_id", F.lag("file_id").over(w)) \
        .where(F.col("previous_file_id").isNotNull()).select("file_id", "previous_file_id")
    fields = trim_cells(split_literal(strip_ws(F.col("line")), F.lit(delimiter)))
    body = F.slice(fields, 1, F.size(fields) - 1)
    fps = lines.where("is_data").select("file_id", fingerprint(body).alias("fp")).distinct()
    cur = fps.join(broadcast_if_small(pairs.select("file_id")), "file_id") \
        .select("file_id", "fp", F.lit(1).alias("_cur"), F.lit(0).alias("_prev"))
    prev = fps.withColumnRenamed("file_id", "previous_file_id").join(broadcast_if_small(pairs), "previous_file_id") \
        .select("file_id", "fp", F.lit(0).alias("_cur"), F.lit(1).alias("_prev"))
    tagged = cur.unionByName(prev).groupBy("file_id", "fp").agg(F.max("_cur").alias("c"), F.max("_prev").alias("p"))
    counts = tagged.groupBy("file_id").agg(
        F.count_if((F.col("c") == 1) & (F.col("p") == 1)).alias("n_kept"),
        F.count_if((F.col("c") == 0) & (F.col("p") == 1)).alias("n_dropped"),
        F.count_if((F.col("c") == 1) & (F.col("p") == 0)).alias("n_new"))
    return pairs.join(counts, "file_id", "left").select(
        "file_id", "previous_file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_kept", "n_dropped", "n_new")])
