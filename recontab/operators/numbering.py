"""Dense 0-based positions within groups, without one task per group.

A window ``row_number() over (partition by g order by o)`` sends each group to
a single task; with one group holding a third of the data that task is the
whole job.  Here rows are cut into blocks of consecutive ``order`` values,
ranked within blocks (bounded partitions), and blocks get their offsets from
a small prefix sum over per-block counts.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab.session import broadcast_once

BLOCK_SIZE = 1 << 16


def add_positions(df: DataFrame, keys: list[str], order: str, out: str = "pos",
                  block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by ``order`` within ``keys``.

    ``order`` must be a non-negative integral column, unique within a group.
    """
    blk = "_blk"
    with_blk = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    counts = with_blk.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, blk, F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    in_block = Window.partitionBy(*keys, blk).orderBy(order)
    return (with_blk.join(broadcast_once(offsets, "offsets"), [*keys, blk])
            .withColumn(out, (F.col("_off") + F.row_number().over(in_block) - 1).cast("long"))
            .drop(blk, "_off"))


def add_running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                    inclusive: bool = False, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` ordered before
    this one (and this one too when ``inclusive``), using bounded blocks of ``order``."""
    blk = "_blk"
    with_blk = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    sums = with_blk.groupBy(*keys, blk).agg(F.sum(value).alias("_s"))
    prior = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, blk, F.coalesce(F.sum("_s").over(prior), F.lit(0)).alias("_off"))
    end = 0 if inclusive else -1
    in_block = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    running = F.coalesce(F.sum(value).over(in_block), F.lit(0))
    return (with_blk.join(broadcast_once(offsets, "offsets"), [*keys, blk])
            .withColumn(out, (F.col("_off") + running).cast("long"))
            .drop(blk, "_off"))


def add_running_last(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                     block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the rows of the same ``keys`` ordered
    before this one (NULL if there is none), using bounded blocks of ``order``."""
    blk = "_blk"
    with_blk = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    lasts = with_blk.groupBy(*keys, blk).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_l"))
    prior = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*keys, blk, F.last("_l", ignorenulls=True).over(prior).alias("_carried"))
    in_block = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (with_blk.join(broadcast_once(carried, "carried"), [*keys, blk])
            .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(in_block), "_carried"))
            .drop(blk, "_carried"))
