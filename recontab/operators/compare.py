"""Comparisons of both sides of a request by whole rows or by a key.

Unlike row matching for the summary, these take every row into account, whatever the
request says about lookup, caps and scope.  Rows are equal when all their cells are, NULL
only to NULL.  They meet by a digest of their cells; nothing gathers the copies of a row.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recontab.functions.encoding import repair_mojibake
from recontab.functions.numbers import normalize_cells
from recontab.functions.text import canonicalize_cells, trim_cells
from recontab.operators.numbering import add_positions
from recontab.session import broadcast_if_small, materialize

# Cleanings of a row from light to heavy; each starts from the cells as they were read.
CLEANINGS = {
    "raw": lambda cells: cells,
    "trimmed": trim_cells,
    "canonical": lambda cells: canonicalize_cells(trim_cells(cells)),
    "numbers": lambda cells: canonicalize_cells(normalize_cells(trim_cells(cells))),
    "repaired": lambda cells: canonicalize_cells(normalize_cells(trim_cells(F.transform(cells, lambda c: repair_mojibake(c))))),
}


def row_digest(cells: Column) -> Column:
    """A digest that only rows with equal cells share: every cell is written with its length."""
    written = F.transform(cells, lambda c: F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")))
    return F.md5(F.array_join(written, ""))


def comparable(stats: DataFrame) -> DataFrame:
    """Requests whose sides both scanned and have equal width; an empty side fits any width."""
    widths = F.collect_set(F.when(F.col("n") > 0, F.col("w_prep")))
    return (stats.groupBy("request_id").agg(F.count(F.lit(1)).alias("sides"), F.bool_and("ok").alias("ok"), F.size(widths).alias("widths"))
            .where((F.col("sides") == 2) & F.col("ok") & (F.col("widths") <= 1)).select("request_id"))


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.where(F.col("side") == side)


def target_corrections(prepared: DataFrame, scanned: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows to insert into and delete from the right side so that it holds the left side's rows.

    Copies match one for one: the nth copy of a row on the left cancels the nth on the
    right.  Only rows that one side holds more often are looked at further, and only
    where both sides hold some are copies numbered, in blocks of positions.

    ``scanned`` gives the cells as read; ``requests`` the ids to compare.  Returns
    request_id, action, pos and cells.
    """
    rows = prepared.join(broadcast_if_small(requests), "request_id", "left_semi").select(
        "request_id", "side", "pos", row_digest(F.col("cells")).alias("digest"))
    left = F.col("side") == "left"
    counts = rows.groupBy("request_id", "digest").agg(F.count_if(left).alias("n_left"), F.count_if(~left).alias("n_right"))
    uneven = materialize(counts.where(F.col("n_left") != F.col("n_right")), "uneven_rows")
    more = uneven.select("request_id", "digest", F.when(F.col("n_left") > F.col("n_right"), "left").otherwise("right").alias("side"),
                         F.least("n_left", "n_right").alias("n_matched"))
    surplus = materialize(rows.join(more, ["request_id", "digest", "side"]), "surplus_copies")
    numbered = add_positions(surplus.where(F.col("n_matched") > 0), ["request_id", "side", "digest"], "pos", out="copy")
    unmatched = surplus.where(F.col("n_matched") == 0).drop("n_matched").unionByName(
        numbered.where(F.col("copy") >= F.col("n_matched")).drop("n_matched", "copy"))
    cells = scanned.select("request_id", "side", "pos", "cells")
    return unmatched.drop("digest").join(cells, ["request_id", "side", "pos"]).select(
        "request_id", F.when(left, "insert").otherwise("delete").alias("action"), "pos", "cells")


def explain_matches(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """For each left row, the lightest cleaning under which some right row equals it, else ``none``.

    ``rows`` has request_id, side, pos and the cells before any cleaning.  Each cleaning is
    applied only to the left rows that all lighter ones left without a match, and to the
    right rows of their requests.  Returns request_id, pos and stage.
    """
    rows = rows.join(broadcast_if_small(requests), "request_id", "left_semi").select("request_id", "side", "pos", "cells")
    waiting, right = _side(rows, "left").drop("side"), _side(rows, "right").select("request_id", "cells")
    explained = []
    for stage, clean in CLEANINGS.items():
        there = right.select("request_id", row_digest(clean(F.col("cells"))).alias("digest")).distinct().withColumn("found", F.lit(True))
        tried = waiting.withColumn("digest", row_digest(clean(F.col("cells")))).join(there, ["request_id", "digest"], "left")
        tried = materialize(tried.select("request_id", "pos", F.when(F.col("found"), stage).alias("stage"),
                                         F.when(F.col("found").isNull(), F.col("cells")).alias("cells")), f"explained_{stage}")
        explained.append(tried.where(F.col("stage").isNotNull()).select("request_id", "pos", "stage"))
        waiting = tried.where(F.col("stage").isNull()).select("request_id", "pos", "cells")
        still = waiting.select("request_id").distinct()
        right = right.join(broadcast_if_small(still), "request_id", "left_semi")
    result = waiting.select("request_id", "pos", F.lit("none").alias("stage"))
    for part in explained:
        result = result.unionByName(part)
    return result


def reconcile_by_key(prepared: DataFrame, requests: DataFrame, key_position: int = 0) -> DataFrame:
    """Each key of either side as equal, changed, missing or extra, with the changed cells.

    The key is the cell at ``key_position``; NULL counts as ''.  Whether a side holds one or
    several versions of a key shows in the least and greatest hash of its rows, so no row of
    the result grows with the number of rows of a key.  Cells are fetched for changed keys only.

    Returns request_id, key, status, n_left, n_right and changes.
    """
    key = F.coalesce(F.get("cells", F.lit(key_position)), F.lit("")).alias("key")
    rows = prepared.join(broadcast_if_small(requests), "request_id", "left_semi").select("request_id", "side", "pos", key, "cells")
    digest = row_digest(F.col("cells"))
    halves = [F.conv(F.substring(digest, at, 15), 16, 10).cast("long").alias(f"hash{k}") for k, at in enumerate((1, 16))]
    per_side = []
    for side in ("left", "right"):
        here = F.col("side") == side
        per_side += [F.count_if(here).alias(f"n_{side}"), F.min(F.when(here, F.col("pos"))).alias(f"pos_{side}")]
        per_side += [f(F.when(here, F.col(h))).alias(f"{f.__name__}_{h}_{side}") for f in (F.min, F.max) for h in ("hash0", "hash1")]
    keys = rows.select("request_id", "side", "pos", "key", *halves).groupBy("request_id", "key").agg(*per_side)

    def several(side: str) -> Column:
        return ((F.col(f"min_hash0_{side}") != F.col(f"max_hash0_{side}")) | (F.col(f"min_hash1_{side}") != F.col(f"max_hash1_{side}")))

    same = (F.col("min_hash0_left") == F.col("min_hash0_right")) & (F.col("min_hash1_left") == F.col("min_hash1_right"))
    status = (F.when(F.col("key") == "", "no_key").when(F.col("n_right") == 0, "left_only").when(F.col("n_left") == 0, "right_only")
              .when(several("left") | several("right"), "ambiguous").when(same, "equal").otherwise("changed"))
    keys = materialize(keys.select("request_id", "key", status.alias("status"), "n_left", "n_right", "pos_left", "pos_right"), "keys")
    changed = keys.where(F.col("status") == "changed")
    for side in ("left", "right"):
        cells = _side(rows, side).select("request_id", F.col("pos").alias(f"pos_{side}"), F.col("cells").alias(f"{side}_cells"))
        changed = changed.join(cells, ["request_id", f"pos_{side}"])
    pairs = F.transform(F.arrays_zip("left_cells", "right_cells"), lambda c, i: F.struct(
        i.alias("position"), c["left_cells"].alias("left_value"), c["right_cells"].alias("right_value")))
    changes = F.filter(pairs, lambda c: ~c["left_value"].eqNullSafe(c["right_value"]))
    none = F.array().cast("array<struct<position:int,left_value:string,right_value:string>>")
    columns = ["request_id", "key", "status", "n_left", "n_right"]
    return keys.where(F.col("status") != "changed").select(*columns, none.alias("changes")).unionByName(
        changed.select(*columns, changes.alias("changes")))
