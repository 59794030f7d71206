"""Estimates that avoid exact distinct counts, full matches or sorts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1% relative
standard deviation; quantiles use Greenwald-Khanna (``percentile_approx``);
similarity probes a deterministic uniform sample of left rows.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab.operators.matching import similarity
from recontab.operators.profiles import explode_cells
from recontab.session import broadcast_if_small

RSD = 0.01
SIMILARITY_SAMPLE = 50_000


def approx_distinct_rows(prepared: DataFrame, sides: DataFrame) -> DataFrame:
    est = prepared.groupBy("request_id", "side").agg(
        F.approx_count_distinct("fingerprint", RSD).alias("_d"))
    df = sides.select("request_id", "side", F.col("n").alias("n_rows")).join(est, ["request_id", "side"], "left")
    return df.select("request_id", "side", F.col("n_rows").cast("long"),
                     F.when(F.col("n_rows") == 0, F.lit(0))
                     .otherwise(F.least(F.coalesce(F.col("_d"), F.lit(0)), F.col("n_rows"))).cast("long")
                     .alias("n_distinct_est"))


def approx_duplication_profile(prepared: DataFrame, sides: DataFrame) -> DataFrame:
    d = approx_distinct_rows(prepared, sides)
    dup = F.when(F.col("n_rows") == 0, F.lit(0.0)).otherwise(
        (F.lit(1.0) - F.col("n_distinct_est") / F.col("n_rows")) * 100.0)
    return d.select("request_id", "side", "n_rows", dup.alias("dup_pct_est"))


def approx_column_cardinality(prepared: DataFrame) -> DataFrame:
    cells = explode_cells(prepared)
    return cells.groupBy("request_id", "side", "position").agg(
        F.approx_count_distinct("value", RSD).cast("long").alias("n_distinct_est"))


def approx_line_length_quantiles(blocks: DataFrame) -> DataFrame:
    q = F.percentile_approx("raw_len", [0.5, 0.99], 10000)
    return blocks.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("raw_len").cast("int").alias("max_len"), q.alias("_q")) \
        .select("file_id", "n_lines", "max_len", F.col("_q")[0].cast("int").alias("p50_est"),
                F.col("_q")[1].cast("int").alias("p99_est"))


def approx_similarity(prepared: DataFrame, info: DataFrame, sample: int = SIMILARITY_SAMPLE) -> DataFrame:
    """Found share of a uniform sample of probed left rows, scaled to the probe set.

    Each request keeps about ``sample`` of its probed left rows, chosen by a
    hash of the position (every row when there are fewer), and looks only
    those up among the right side's distinct fingerprints.
    """
    th = info.where(F.col("status") == "compared").select(
        "request_id", "n1", "n2", "k",
        F.least(F.lit(1.0), F.lit(float(sample)) / F.greatest(F.col("k"), F.lit(1))).alias("_rate"))
    small = broadcast_if_small(th)
    h = (F.abs(F.xxhash64("request_id", "pos")) % 1_000_000) / 1_000_000.0
    probe = prepared.where(F.col("side") == "left").join(small, "request_id") \
        .where((F.col("pos") < F.col("k")) & (h < F.col("_rate")))
    right_fps = prepared.where(F.col("side") == "right").join(small.select("request_id"), "request_id", "left_semi") \
        .select("request_id", "fingerprint").distinct().withColumn("_hit", F.lit(1))
    tally = probe.join(right_fps, ["request_id", "fingerprint"], "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_s"), F.count("_hit").alias("_f"))
    df = th.join(tally, "request_id", "left")
    found_est = F.when(F.coalesce(F.col("_s"), F.lit(0)) == 0, F.lit(0.0)) \
        .otherwise(F.col("_f") / F.col("_s") * F.col("k"))
    return df.select("request_id", similarity(found_est, F.col("n1"), F.col("n2")).alias("similarity_est"))


def sample_rows_for_review(statuses: DataFrame, n: int = 20, seed: int = 17) -> DataFrame:
    """Up to ``n`` not-found rows per request side, picked by a seeded hash of the position."""
    nf = statuses.where(F.col("status") != "found").withColumn(
        "_h", F.xxhash64(F.lit(seed), "request_id", "side", "pos"))
    w = Window.partitionBy("request_id", "side").orderBy("_h", "pos")
    return nf.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n).select(
        "request_id", "side", F.col("sample_rank").cast("int"), "pos", "status", "content")
