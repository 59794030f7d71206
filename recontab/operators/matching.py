"""Row matching between the two sides of each request.

Matching is by fingerprint (MD5 of the prepared cells) and never consumes a
match: every left row whose content occurs anywhere on the right is found,
however many equal rows either side holds.

Statuses, with n1 and n2 the side row counts, m = min(n1, n2) (m = n1 for left
rows when scope is 'all') and k = min(m, max_probe_rows):

  left   pos < k, content on the right        found
         pos < k, otherwise                   missing
         k <= pos < m                         over_cap
         pos >= m                             surplus
  right  content among left rows pos < k      found, else missing
  both   lookup off: unchecked if pos < m, else surplus

Row statuses come from joins of rows against *distinct* fingerprints of the
other side (skewed rows are split by adaptive skew-join handling).  Counts
for summaries never touch rows twice: they aggregate per fingerprint first
(map-side partial aggregation absorbs hot fingerprints) and then per request.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recontab.session import broadcast_if_small

STATUS_ORDER = ["over_cap", "missing", "surplus", "unchecked"]


def request_info(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per request: side facts, status and the thresholds m and k.

    status is 'no_right' without a right file, 'error' when a side failed to
    scan, 'width_mismatch' when prepared widths differ, else 'compared'.
    """
    def side(name, suffix):
        return stats.where(F.col("side") == name).select(
            "request_id", F.col("n").alias("n" + suffix), F.col("w_prep").alias("w" + suffix),
            F.col("ok").alias("ok" + suffix), F.col("w").alias("scan_w" + suffix))

    df = (requests.join(side("left", "1"), "request_id", "left")
          .join(side("right", "2"), "request_id", "left"))
    status = (F.when(F.col("right_file_id").isNull(), F.lit("no_right"))
              .when(~F.col("ok1") | ~F.col("ok2"), F.lit("error"))
              .when(F.col("w1") != F.col("w2"), F.lit("width_mismatch"))
              .otherwise(F.lit("compared")))
    m = F.least("n1", "n2")
    m_left = F.when(F.col("scope") == "all", F.col("n1")).otherwise(m)
    cap = F.col("max_probe_rows")
    capped = F.when(cap.isNull(), m_left).otherwise(F.least(m_left, F.greatest(cap, F.lit(0))))
    k = F.when(F.col("lookup"), capped).otherwise(F.lit(0))
    return df.select(
        "request_id", "table_prefix", "left_file_id", "right_file_id", "delimiter", "lookup", "scope",
        "max_probe_rows", "requested_at", status.alias("status"),
        "n1", "n2", "w1", "w2", "ok1", "ok2", "scan_w1", "scan_w2",
        m.alias("m"), m_left.alias("m_left"), k.cast("long").alias("k"),
    )


def _with_thresholds(prepared: DataFrame, info: DataFrame) -> DataFrame:
    th = broadcast_if_small(info.where(F.col("status") == "compared")
                            .select("request_id", "m", "m_left", "k", "lookup"))
    return prepared.join(th, "request_id")


def classify_rows(prepared: DataFrame, info: DataFrame) -> DataFrame:
    """Status of every prepared row of compared requests.

    Returns request_id, side, pos, status, is_surplus, content, fingerprint.
    """
    rows = _with_thresholds(prepared, info)
    left = rows.where(F.col("side") == "left")
    right = rows.where(F.col("side") == "right")
    right_fps = right.select("request_id", "fingerprint").distinct().withColumn("_hit", F.lit(True))
    probe_fps = (left.where(F.col("pos") < F.col("k")).select("request_id", "fingerprint")
                 .distinct().withColumn("_hit", F.lit(True)))
    pos = F.col("pos")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    left_status = (
        F.when(~F.col("lookup"), F.when(pos < F.col("m_left"), "unchecked").otherwise("surplus"))
        .when(pos < F.col("k"), F.when(hit, "found").otherwise("missing"))
        .when(pos < F.col("m_left"), "over_cap")
        .otherwise("surplus")
    )
    right_status = (
        F.when(~F.col("lookup"), F.when(pos < F.col("m"), "unchecked").otherwise("surplus"))
        .when(hit, "found").otherwise("missing")
    )
    cols = ["request_id", "side", "pos"]
    tail = ["content", "fingerprint"]
    lst = left.join(right_fps, ["request_id", "fingerprint"], "left").select(
        *cols, left_status.alias("status"), (pos >= F.col("m_left")).alias("is_surplus"), *tail)
    rst = right.join(probe_fps, ["request_id", "fingerprint"], "left").select(
        *cols, right_status.alias("status"), (pos >= F.col("m")).alias("is_surplus"), *tail)
    return lst.unionByName(rst)


def fingerprint_tallies(prepared: DataFrame, info: DataFrame) -> DataFrame:
    """Per (request_id, fingerprint): left rows, probed left rows and right rows.

    Covers every request whose sides scanned, compared or not.
    """
    th = broadcast_if_small(info.select("request_id", "k", "status"))
    rows = prepared.select("request_id", "side", "pos", "fingerprint").join(th, "request_id")
    is_left = F.col("side") == "left"
    return rows.groupBy("request_id", "fingerprint").agg(
        F.count_if(is_left).alias("lc"),
        F.count_if(is_left & (F.col("pos") < F.col("k"))).alias("lp"),
        F.count_if(~is_left).alias("rc"),
    )


def match_counts(tallies: DataFrame) -> DataFrame:
    """Per request: distinct fingerprints per side, found left rows, found right rows."""
    return tallies.groupBy("request_id").agg(
        F.count_if(F.col("lc") > 0).alias("d1"),
        F.count_if(F.col("rc") > 0).alias("d2"),
        F.sum(F.when(F.col("rc") > 0, F.col("lp")).otherwise(0)).alias("n_found"),
        F.sum(F.when(F.col("lp") > 0, F.col("rc")).otherwise(0)).alias("n_right_found"),
    )


def similarity(n_found, n1, n2):
    longer = F.greatest(n1, n2)
    return F.when(longer == 0, F.lit(100.0)).otherwise(n_found.cast("double") / longer * 100.0)


def summarize(info: DataFrame, counts: DataFrame) -> DataFrame:
    """One summary row per request from request facts and match counts."""
    df = info.join(broadcast_if_small(counts), "request_id", "left")
    compared = F.col("status") == "compared"

    def only(c):
        return F.when(compared, c)

    n_found = F.coalesce(F.col("n_found"), F.lit(0))
    n_missing = F.col("k") - n_found
    over_cap = F.when(F.col("lookup"), F.col("m_left") - F.col("k")).otherwise(F.lit(0))
    return df.select(
        "request_id", "status",
        F.col("w1").cast("int").alias("w1"), F.col("w2").cast("int").alias("w2"),
        F.col("n1").cast("long").alias("n1"), F.col("n2").cast("long").alias("n2"),
        F.when(F.col("ok1"), F.coalesce(F.col("d1"), F.lit(0))).cast("long").alias("d1"),
        F.when(F.col("ok2"), F.coalesce(F.col("d2"), F.lit(0))).cast("long").alias("d2"),
        only(n_found).cast("long").alias("n_found"),
        only(n_missing).cast("long").alias("n_missing"),
        only(over_cap).cast("long").alias("n_over_cap"),
        only(F.col("n1") - F.col("m_left")).cast("long").alias("n_surplus_left"),
        only(F.coalesce(F.col("n_right_found"), F.lit(0))).cast("long").alias("n_right_found"),
        only(F.col("n2") - F.col("m")).cast("long").alias("n_right_surplus"),
        only(similarity(n_found, F.col("n1"), F.col("n2"))).alias("similarity"),
    )


def content_index(prepared: DataFrame) -> DataFrame:
    """Per (request_id, side, fingerprint): every position holding it, ascending."""
    return (prepared.groupBy("request_id", "side", "fingerprint")
            .agg(F.sort_array(F.collect_list("pos")).alias("positions"))
            .withColumn("n", F.size("positions").cast("long")))


def match_rows(statuses: DataFrame) -> DataFrame:
    """Found left rows with every right position holding the same fingerprint."""
    right_index = (statuses.where((F.col("side") == "right") & (F.col("status") == "found"))
                   .groupBy("request_id", "fingerprint")
                   .agg(F.sort_array(F.collect_list("pos")).alias("right_positions")))
    found = statuses.where((F.col("side") == "left") & (F.col("status") == "found"))
    return found.join(right_index, ["request_id", "fingerprint"]).select(
        "request_id", "pos", "right_positions", "content")


def unmatched_left(statuses: DataFrame) -> DataFrame:
    return statuses.where((F.col("side") == "left") & (F.col("status") == "missing")) \
        .select("request_id", "pos", "content")


def matched_right(statuses: DataFrame) -> DataFrame:
    return statuses.where((F.col("side") == "right") & (F.col("status") == "found")) \
        .select("request_id", "pos", "content")


def unmatched_right(statuses: DataFrame) -> DataFrame:
    return statuses.where((F.col("side") == "right") & (F.col("status") != "found")) \
        .select("request_id", "pos", "content")


def surplus_rows(prepared: DataFrame, stats: DataFrame) -> DataFrame:
    """Rows at pos >= min(n1, n2), on either side, whatever their content."""
    n = stats.groupBy("request_id").agg(F.min("n").alias("_m"), F.count(F.lit(1)).alias("_sides"))
    th = broadcast_if_small(n.where(F.col("_sides") == 2).select("request_id", "_m"))
    return (prepared.join(th, "request_id").where(F.col("pos") >= F.col("_m"))
            .select("request_id", "side", "pos", "cells"))
