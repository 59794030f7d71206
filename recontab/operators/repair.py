"""Mojibake repair over decoded lines and per-file encoding facts."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recontab.functions.encoding import repair_mojibake, repair_mojibake_once
from recontab.functions.numbers import let
from recontab.session import broadcast_if_small

MAX_PASSES = 10


def repair_encoding(lines: DataFrame) -> DataFrame:
    """Each line repaired with two passes (double encoding), and whether it changed."""
    fixed = repair_mojibake(F.col("line"))
    return lines.select("file_id", "line_no", fixed.alias("line"), F.col("line").alias("_in")) \
        .select("file_id", "line_no", "line", (F.col("line") != F.col("_in")).alias("changed"))


def repair_until_stable(line, max_passes: int = MAX_PASSES):
    """Struct (line, passes): passes applied until one changes nothing, at most ``max_passes``."""
    init = F.struct(line.alias("line"), F.lit(0).alias("passes"), F.lit(False).alias("done"))

    def step(acc, _):
        return F.when(acc["done"], acc).otherwise(let(repair_mojibake_once(acc["line"]), lambda nl: F.struct(
            nl.alias("line"),
            (acc["passes"] + F.when(nl != acc["line"], 1).otherwise(0)).alias("passes"),
            (nl == acc["line"]).alias("done"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(max_passes)), init, step)


def repair_encoding_fixpoint(lines: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    r = repair_until_stable(F.col("line"), max_passes)
    return lines.select("file_id", "line_no", r.alias("_r")).select(
        "file_id", "line_no", F.col("_r.line").alias("line"), F.col("_r.passes").cast("int").alias("passes"))


def file_encoding_report(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Per file: encoding, byte-order mark, CR endings, invalid, mojibake and non-ASCII lines."""
    agg = lines.groupBy("file_id").agg(
        F.count_if(repair_mojibake(F.col("line")) != F.col("line")).alias("n_mojibake"),
        F.count_if(F.col("line").rlike("[^\\x{00}-\\x{7F}]")).alias("n_non_ascii"))
    f = broadcast_if_small(facts.select("file_id", "encoding", "has_bom", "n_cr",
                                        F.col("n_invalid_lines").alias("n_invalid_utf8")))
    return agg.join(f, "file_id").select("file_id", "encoding", "has_bom", "n_cr", "n_invalid_utf8",
                                         "n_mojibake", "n_non_ascii")
