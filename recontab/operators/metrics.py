"""Counts, shares and report samples over scan facts, prepared rows and statuses."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab.operators.matching import STATUS_ORDER, similarity
from recontab.operators.numbering import add_positions
from recontab.session import broadcast_if_small


def compare_row_counts(info: DataFrame) -> DataFrame:
    """Both row counts per request, whether they agree and by how much they differ."""
    both = info.where(F.col("ok1") & F.col("ok2"))
    return both.select("request_id", "n1", "n2", (F.col("n1") == F.col("n2")).alias("equal"),
                       F.abs(F.col("n1") - F.col("n2")).alias("diff"))


def duplication_profile(prepared: DataFrame, stats: DataFrame) -> DataFrame:
    """Per side: rows, distinct fingerprints and (1 - distinct / rows) * 100 (0 when empty)."""
    distinct = prepared.groupBy("request_id", "side").agg(
        F.count_distinct("fingerprint").alias("n_distinct"))
    sides = stats.where("ok").select("request_id", "side", F.col("n").alias("n_rows"))
    df = sides.join(distinct, ["request_id", "side"], "left") \
        .withColumn("n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0)))
    dup = F.when(F.col("n_rows") == 0, F.lit(0.0)) \
        .otherwise((F.lit(1.0) - F.col("n_distinct") / F.col("n_rows")) * 100.0)
    return df.select("request_id", "side", F.col("n_rows").cast("long"),
                     F.col("n_distinct").cast("long"), dup.alias("dup_pct"))


def similarity_score(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("status") == "compared").select("request_id", "n_found", "similarity")


def match_coverage(statuses: DataFrame) -> DataFrame:
    """Per side with rows: found and not-found counts and their percentages."""
    agg = statuses.groupBy("request_id", "side").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "found").alias("n_found"))
    return agg.select(
        "request_id", "side", "n_found", (F.col("_n") - F.col("n_found")).alias("n_not_found"),
        (F.col("n_found") / F.col("_n") * 100.0).alias("found_pct"),
        ((F.col("_n") - F.col("n_found")) / F.col("_n") * 100.0).alias("not_found_pct"))


def compare_schemas(stats: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Per request and position: presence on each side, types, and whether they differ.

    Every cell is text, so a position both sides have is typed 'string' on
    both; when widths differ the type comparison is not made (NULL).
    """
    w = stats.select("request_id", "side", F.when(F.col("ok"), F.col("w_prep")).otherwise(0).alias("wp"))
    wide = (w.groupBy("request_id").pivot("side", ["left", "right"]).agg(F.first("wp"))
            .join(request_ids, "request_id", "left_semi")
            .select("request_id", F.coalesce("left", F.lit(0)).alias("wl"),
                    F.coalesce("right", F.lit(0)).alias("wr")))
    # sequence(0, -1) counts down, so requests with no positions are left out first.
    pos = wide.where(F.greatest("wl", "wr") > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest("wl", "wr") - 1)).alias("position"))
    in_l = F.col("position") < F.col("wl")
    in_r = F.col("position") < F.col("wr")
    return pos.select(
        "request_id", F.col("position").cast("int"),
        F.when(in_l & in_r, "both").when(in_l, "left_only").otherwise("right_only").alias("presence"),
        F.when(in_l, F.lit("string")).alias("left_type"),
        F.when(in_r, F.lit("string")).alias("right_type"),
        F.when(F.col("wl") == F.col("wr"), F.lit(False)).alias("type_differs"),
    )


def _status_rank(side_col, status_col):
    ranks = F.create_map(*[x for i, s in enumerate(STATUS_ORDER) for x in (F.lit(s), F.lit(i))])
    return F.when(side_col == "left", ranks[status_col]).otherwise(F.lit(0))


def sample_unmatched(statuses: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` not-found rows per side in report order, and how many remain.

    Left order: over_cap, missing, surplus, unchecked, each by pos; right by
    pos.  The per-side limit is applied before the shuffle (window group
    limit), so a large side never travels whole to one task.
    """
    nf = statuses.where(F.col("status") != "found") \
        .withColumn("_r", _status_rank(F.col("side"), F.col("status")))
    w = Window.partitionBy("request_id", "side").orderBy("_r", "pos")
    top = nf.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    totals = nf.groupBy("request_id", "side").agg(F.count(F.lit(1)).alias("_total"))
    shown = F.least(F.col("_total"), F.lit(n))
    return top.join(broadcast_if_small(totals), ["request_id", "side"]).select(
        "request_id", "side", F.col("rank").cast("int"), "pos", "content",
        F.greatest(F.col("_total") - shown, F.lit(0)).cast("long").alias("n_more"))


def unmatched_export_rows(statuses: DataFrame) -> DataFrame:
    """Left rows skipped by the cap, then missing ones, numbered 1.. per request."""
    rows = statuses.where((F.col("side") == "left") & F.col("status").isin("over_cap", "missing"))
    order = F.col("pos") + F.when(F.col("status") == "missing", F.lit(1 << 42)).otherwise(F.lit(0))
    numbered = add_positions(rows.withColumn("_ord", order), ["request_id"], "_ord", out="_i")
    return numbered.select("request_id", (F.col("_i") + 1).alias("line_no"), "pos", "content")


def similarity_expr(n_found, n1, n2):
    return similarity(n_found, n1, n2)
