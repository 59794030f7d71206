"""What the values of each field position tell: totals, types and change between deliveries.

Cells are exploded to one row per cell and combined within each task before they are
shuffled, so a wide or very long side costs no more than its distinct positions.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recontab.functions.numbers import is_number_like, normalize_number
from recontab.operators.profiles import explode_cells
from recontab.session import broadcast_if_small

# Finite numbers as normalize_number writes them: group 1 digits with sign and point, group 2 exponent.
_FINITE = "\\A(-?[0-9]+(?:\\.[0-9]+)?)(?:e([+-][0-9]+))?\\z"
# Sums are kept in whole multiples of 10 ** (12 * k - 10): amounts with up to ten decimals share one k.
_STEP, _DECIMALS = 12, 10


def _both_sides(df: DataFrame, *columns: str) -> list[Column]:
    """Each column once for either side, named ``left_`` and ``right_``."""
    return [F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}") for c in columns for side in ("left", "right")]


def control_totals(trimmed: DataFrame) -> DataFrame:
    """Count, sum, least and greatest of the numbers at each position of both sides.

    Numbers are added as whole decimal digits, which is exact, so the order of rows never
    matters; the result is rounded to a double once for all numbers of ordinary size.
    """
    cells = explode_cells(trimmed).select("request_id", "side", "position", normalize_number(F.col("value")).alias("number"))
    cells = cells.where(F.col("number").rlike(_FINITE))
    written = F.regexp_extract("number", _FINITE, 1)
    exponent = F.coalesce(F.regexp_extract("number", _FINITE, 2).try_cast("int"), F.lit(0)) - F.length(F.regexp_extract(written, "\\.(.*)", 1))
    cells = cells.select("request_id", "side", "position", F.col("number").cast("double").alias("value"),
                         F.replace(written, F.lit(".")).cast("decimal(38,0)").alias("digits"), exponent.alias("exponent"),
                         F.floor((exponent + _DECIMALS) / F.lit(_STEP)).cast("int").alias("scale"))
    shift = F.concat(F.lit("1"), F.repeat(F.lit("0"), F.col("exponent") + _DECIMALS - F.col("scale") * _STEP)).cast("decimal(12,0)")
    whole = (F.col("digits").cast("decimal(25,0)") * shift).cast("decimal(38,0)")
    parts = cells.groupBy("request_id", "side", "position", "scale").agg(
        F.count(F.lit(1)).alias("n"), F.sum(whole).alias("total"), F.min("value").alias("min"), F.max("value").alias("max"))
    total = F.concat(F.col("total").cast("string"), F.lit("e"), (F.col("scale") * _STEP - _DECIMALS).cast("string")).cast("double")
    sides = parts.groupBy("request_id", "side", "position").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("scale", total.alias("total")))).alias("totals"),
        F.min("min").alias("min"), F.max("max").alias("max"))
    sides = sides.withColumn("sum", F.aggregate("totals", F.lit(0.0), lambda a, t: a + t["total"]))
    wide = sides.groupBy("request_id", "position").agg(*_both_sides(sides, "n", "sum", "min", "max"))
    return wide.fillna(0, ["left_n", "right_n"])


_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _real_day(value: Column) -> Column:
    day = F.substring(value, 1, 10)
    return F.coalesce((day >= "0001") & day.try_cast("date").isNotNull(), F.lit(False))


# Types from narrow to wide, with whether a filled cell fits.
TYPES = {
    "bigint": lambda v: v.rlike("\\A-?[0-9]+\\z") & v.try_cast("bigint").isNotNull(),
    "double": is_number_like,
    "date": lambda v: v.rlike(f"\\A{_DAY}\\z") & _real_day(v),
    "timestamp": lambda v: v.rlike(f"\\A{_DAY} {_TIME}\\z") & _real_day(v),
}


def compare_typed_tables(trimmed: DataFrame, stats: DataFrame) -> DataFrame:
    """The type of each position on both sides, and how many right cells break the left one.

    For each type the cells that do not fit it are counted, on both sides in one pass.  A
    column has the first type without any; these counts also give the misfits.  ``stats``
    has the sides to compare, with their prepared width.
    """
    filled = explode_cells(trimmed).where(F.col("value") != "")
    tallies = filled.groupBy("request_id", "side", "position").agg(
        F.count(F.lit(1)).alias("filled"), *(F.count_if(~fits(F.col("value"))).alias(name) for name, fits in TYPES.items()))
    width = F.when(F.col("n") > 0, F.col("w_prep")).otherwise(0)
    both = stats.groupBy("request_id").agg(F.count(F.lit(1)).alias("sides"), F.bool_and("ok").alias("ok"),
                                           F.max(F.when(F.col("side") == "left", width)).alias("left"),
                                           F.max(F.when(F.col("side") == "right", width)).alias("right"))
    wider = F.greatest("left", "right")
    positions = both.where((F.col("sides") == 2) & F.col("ok") & (wider > 0)).select(
        "request_id", "left", "right", F.explode(F.sequence(F.lit(0), wider - 1)).alias("position"))
    for side in ("left", "right"):
        own = tallies.where(F.col("side") == side).select("request_id", "position", *(F.col(c).alias(f"{side}_{c}") for c in ("filled", *TYPES)))
        positions = positions.join(own, ["request_id", "position"], "left")

    def typed(side: str) -> Column:
        kind = F.when(F.col(f"{side}_filled").isNull(), "void")
        for name in TYPES:
            kind = kind.when(F.col(f"{side}_{name}") == 0, name)
        return F.when(F.col("position") < F.col(side), kind.otherwise("string"))

    left, right = typed("left"), typed("right")
    misfits = F.when(left == "void", F.col("right_filled")).when(left == "string", F.lit(0))
    for name in TYPES:
        misfits = misfits.when(left == name, F.col(f"right_{name}"))
    even = F.col("left") == F.col("right")
    return positions.select("request_id", "position", left.alias("left_type"), right.alias("right_type"),
                            F.when(even, left != right).alias("type_differs"),
                            F.when(even, F.coalesce(misfits, F.lit(0))).alias("n_misfits"))


def previous_deliveries(files: DataFrame) -> DataFrame:
    """Each file with the one of the same side and table delivered before it: file_id, previous_file_id.

    ``files`` has file_id, side, table_name and delivered_at.
    """
    order = Window.partitionBy("side", "table_name").orderBy("delivered_at", "file_id")
    return files.withColumn("previous_file_id", F.lag("file_id").over(order)).where("previous_file_id is not null").select(
        "file_id", "previous_file_id")


def column_drift(trimmed: DataFrame, widths: DataFrame, pairs: DataFrame) -> DataFrame:
    """How the values at each position changed since the previous delivery.

    ``trimmed`` has file_id and cells, ``widths`` file_id, n and w, and ``pairs`` comes from
    ``previous_deliveries``.  Each distinct value of a file is counted once as current and once
    as previous, and both meet in one grouping; values are never joined with values.
    """
    value = F.col("value")
    cells = trimmed.select("file_id", F.posexplode("cells").alias("position", "value")).where(value != "")
    values = cells.groupBy("file_id", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    current = pairs.select("file_id", F.col("file_id").alias("pair"), F.lit(True).alias("now"))
    previous = pairs.select(F.col("previous_file_id").alias("file_id"), F.col("file_id").alias("pair"), F.lit(False).alias("now"))
    roles = broadcast_if_small(current.unionByName(previous))
    now = F.col("now")
    met = values.join(roles, "file_id").groupBy("pair", "position", "value").agg(
        F.sum(F.when(now, F.col("n"))).alias("n"), F.sum(F.when(~now, F.col("n"))).alias("prev_n"))
    measured = met.select("pair", "position", "n", "prev_n", F.length(value).alias("len"), is_number_like(value).alias("numeric"))

    def measures(n: str, prefix: str) -> list[Column]:
        there = F.col(n).isNotNull()
        return [F.sum(n).alias(f"{prefix}filled"), F.count_if(there).alias(f"{prefix}n_distinct"),
                F.max(F.when(there, F.col("len"))).alias(f"{prefix}max_len"),
                F.sum(F.when(F.col("numeric"), F.col(n))).alias(f"{prefix}numeric")]

    tallies = measured.groupBy("pair", "position").agg(
        *measures("n", ""), *measures("prev_n", "prev_"), F.count_if(F.col("prev_n").isNull()).alias("n_new"),
        F.count_if(F.col("n").isNull()).alias("n_gone"))
    sized = pairs
    for c, prefix in (("file_id", ""), ("previous_file_id", "prev_")):
        sized = sized.join(widths.select(F.col("file_id").alias(c), F.col("n").alias(f"{prefix}rows"), F.col("w").alias(f"{prefix}w")), c)
    positions = sized.withColumn("position", F.explode(F.sequence(F.lit(0), F.greatest("w", "prev_w") - 1)))
    df = positions.join(tallies.withColumnRenamed("pair", "file_id"), ["file_id", "position"], "left")

    def shown(prefix: str) -> dict[str, Column]:
        there = F.col("position") < F.col(f"{prefix}w")
        filled = F.coalesce(F.col(f"{prefix}filled"), F.lit(0))
        return {
            f"{prefix}filled_pct": F.when(there, filled / F.col(f"{prefix}rows") * 100.0),
            f"{prefix}n_distinct": F.when(there, F.coalesce(F.col(f"{prefix}n_distinct"), F.lit(0))),
            f"{prefix}max_len": F.when(there, F.col(f"{prefix}max_len")),
            f"{prefix}numeric_pct": F.when(there & (filled > 0), F.coalesce(F.col(f"{prefix}numeric"), F.lit(0)) / filled * 100.0),
        }

    now_shown, before = shown(""), shown("prev_")
    both = [c.alias(name) for k in now_shown for name, c in ((k, now_shown[k]), (f"prev_{k}", before[f"prev_{k}"]))]
    return df.select("file_id", "position", "previous_file_id", *both,
                     *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_new", "n_gone")))
