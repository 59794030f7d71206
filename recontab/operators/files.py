"""Checks over delivered files: names, stamps, deliveries, sizes and loads.

File names look like ``<TABLE>_<yyyymmdd>_<hhmm>.txt``; the text before the
first '_' names the table.  All times are UTC; stamps are parsed as UTC
regardless of the session time zone.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab.functions.text import strip_ws
from recontab.session import broadcast_if_small

MIB = 1048576


def table_name_as_given(name) -> "F.Column":
    """Text before the first '_', or the name without its last extension."""
    return F.when(F.instr(name, "_") > 0, F.substring_index(name, "_", 1)) \
        .otherwise(F.regexp_replace(name, "\\.[^.]*\\z", ""))


def table_name(name) -> "F.Column":
    """Lower-cased, whitespace-stripped table name."""
    return F.lower(table_name_as_given(strip_ws(name)))


def stamp_date(name) -> "F.Column":
    """The yyyymmdd part of a stamped name, NULL when absent."""
    s = strip_ws(name)
    d = F.regexp_extract(s, "\\A[^_]*_([0-9]{8})(?:[_.]|\\z)", 1)
    return F.when(d != "", d)


def stamped_at(name) -> "F.Column":
    """The UTC time stamped in ``<table>_<yyyymmdd>_<hhmm>.<ext>``, NULL when not valid."""
    s = strip_ws(name)
    m = "\\A[^_]*_([0-9]{8})_([0-9]{4})\\.[A-Za-z0-9]+\\z"
    digits = F.concat(F.regexp_extract(s, m, 1), F.regexp_extract(s, m, 2), F.lit("Z"))
    return F.when(s.rlike(m), F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmX")))


def hours_between(later, earlier) -> "F.Column":
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def extract_manifest(files: DataFrame, prefix: str = "", max_mb: float = 500) -> DataFrame:
    """Files whose name starts with ``prefix`` (any case), with table name and oversize flag."""
    df = files.where(F.lower("file_name").startswith(prefix.lower()))
    return df.select("file_id", "side", "folder", "file_name",
                     table_name_as_given(F.col("file_name")).alias("table_name"), "size_bytes",
                     (F.col("size_bytes") > F.lit(max_mb * MIB)).alias("oversize"))


def _name_prefixes(files: DataFrame) -> DataFrame:
    """Every prefix of each lower-cased file name."""
    low = F.lower("file_name")
    return files.where(F.length(low) > 0).select("file_id", "side", F.explode(F.sequence(F.lit(1), F.length(low))).alias("_len"), low.alias("_low")) \
        .select("file_id", "side", F.substring(F.col("_low"), F.lit(1), F.col("_len")).alias("_prefix"))


def pair_extracts(requests: DataFrame, files: DataFrame) -> DataFrame:
    """For each request, exactly one non-empty source and target file named by its prefix.

    White space around a prefix and case do not matter; an empty prefix names no file.
    The prefix match is an equi-join on exploded name prefixes (names are
    short), so no request is compared with every file.
    """
    cand = _name_prefixes(files.where(F.col("size_bytes") > 0))
    req = requests.select("request_id", F.lower(strip_ws(F.col("table_prefix"))).alias("_prefix"))
    hits = req.join(cand, "_prefix").groupBy("request_id", "side").agg(
        F.count(F.lit(1)).alias("_n"), F.min("file_id").alias("_id"))

    def side(name, alias):
        h = hits.where(F.col("side") == name).select("request_id", F.col("_n").alias(f"{alias}_n"),
                                                     F.col("_id").alias(f"{alias}_id"))
        return h

    df = requests.select("request_id").join(side("source", "l"), "request_id", "left") \
        .join(side("target", "r"), "request_id", "left")

    def status(n):
        return F.when(F.coalesce(n, F.lit(0)) == 0, "missing").when(n == 1, "ok").otherwise("ambiguous")

    return df.select("request_id", status(F.col("l_n")).alias("left_status"),
                     status(F.col("r_n")).alias("right_status"),
                     F.when(F.col("l_n") == 1, F.col("l_id")).alias("left_file_id"),
                     F.when(F.col("r_n") == 1, F.col("r_id")).alias("right_file_id"))


def delivery_lateness(files: DataFrame) -> DataFrame:
    st = stamped_at(F.col("file_name"))
    lag = hours_between(F.col("delivered_at"), F.col("stamped_at"))
    return files.select("file_id", st.alias("stamped_at"), "delivered_at") \
        .withColumn("lag_hours", lag).withColumn("late", F.col("lag_hours") > 24)


def latest_delivery_per_table(files: DataFrame) -> DataFrame:
    df = files.where((F.col("size_bytes") > 0) & F.col("delivered_at").isNotNull()) \
        .withColumn("table_name", table_name(F.col("file_name")))
    best = F.max_by(F.struct("file_id", "file_name", "delivered_at"), F.struct("delivered_at", "file_id"))
    return df.groupBy("side", "table_name").agg(best.alias("b")).select(
        "side", "table_name", "b.file_id", "b.file_name", "b.delivered_at")


def resent_files(files: DataFrame) -> DataFrame:
    df = files.withColumn("name", F.lower(strip_ws(F.col("file_name"))))
    grp = Window.partitionBy("side", "name")
    order = grp.orderBy(F.col("delivered_at").asc_nulls_last(), "file_id")
    return (df.withColumn("n_copies", F.count(F.lit(1)).over(grp))
            .where(F.col("n_copies") > 1)
            .withColumn("copy_rank", F.row_number().over(order).cast("int"))
            .select("file_id", "side", "name", "n_copies", "copy_rank"))


def orphan_extracts(files: DataFrame) -> DataFrame:
    df = files.select("file_id", "side", table_name(F.col("file_name")).alias("table_name"),
                      stamp_date(F.col("file_name")).alias("stamp_date"))
    keys = df.where(F.col("stamp_date").isNotNull()).select(
        F.col("side").alias("_other"), "table_name", "stamp_date").distinct()
    other = F.when(F.col("side") == "source", "target").otherwise("source")
    return (df.withColumn("_other", other)
            .join(keys, ["_other", "table_name", "stamp_date"], "left_anti")
            .select("file_id", "side", "table_name", "stamp_date"))


def size_consistency(files: DataFrame, facts: DataFrame) -> DataFrame:
    df = files.select("file_id", "size_bytes").join(
        facts.select("file_id", "loaded_bytes", "n_lines"), "file_id", "left")
    loaded = F.coalesce(F.col("loaded_bytes"), F.lit(0)).cast("long")
    return df.select("file_id", "size_bytes", loaded.alias("loaded_bytes"),
                     F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
                     (loaded == F.col("size_bytes")).alias("consistent"))


def late_loaded_lines(blocks: DataFrame, facts: DataFrame) -> DataFrame:
    """Per file: lines that landed more than a day after the file's first line."""
    first = broadcast_if_small(facts.select("file_id", "first_loaded", "last_loaded"))
    late = F.col("loaded_at") > F.col("first_loaded") + F.expr("INTERVAL 24 HOURS")
    return blocks.select("file_id", "loaded_at").join(first, "file_id").groupBy(
        "file_id", "first_loaded", "last_loaded").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(late).alias("n_late"))


def duplicate_load_rows(raw_lines: DataFrame) -> DataFrame:
    per_line = raw_lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_c"))
    agg = per_line.groupBy("file_id").agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return agg.where(F.col("n_rows") > F.col("n_distinct")).select(
        "file_id", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))


def request_validation(requests: DataFrame, files: DataFrame, left_width: DataFrame) -> DataFrame:
    """Checks each request before it runs.

    ``left_width`` holds (request_id, w): the scan width of the left file,
    for requests whose width is known.
    """
    f = files.select("file_id", "side", "file_name")
    lf = f.select(F.col("file_id").alias("left_file_id"), F.col("side").alias("_ls"), F.col("file_name").alias("_ln"))
    rf = f.select(F.col("file_id").alias("right_file_id"), F.col("side").alias("_rs"), F.col("file_name").alias("_rn"))
    df = requests.join(lf, "left_file_id", "left").join(rf, "right_file_id", "left") \
        .join(left_width, "request_id", "left")
    prefix = F.lower(strip_ws(F.col("table_prefix")))

    def fits(name):
        return F.coalesce(F.lower(strip_ws(name)).startswith(prefix), F.lit(True))

    left_ok = F.coalesce(F.col("_ls") == "source", F.lit(False))
    right_ok = F.col("right_file_id").isNotNull() & F.coalesce(F.col("_rs") == "target", F.lit(False))
    excl = F.col("exclude_columns")
    good = F.size(F.array_distinct(F.filter(excl, lambda x: (x >= 0) & (x < F.col("w")))))
    n_bad = F.when(excl.isNull() | F.col("w").isNull(), F.lit(0)).otherwise(F.size(excl) - good)
    return df.select("request_id", left_ok.alias("left_ok"), right_ok.alias("right_ok"),
                     (fits(F.col("_ln")) & fits(F.col("_rn"))).alias("prefix_ok"),
                     n_bad.cast("int").alias("n_bad_exclusions"),
                     (left_ok & right_ok).alias("runnable"))
