"""Text outputs written by executors in row order.

Rows are range-partitioned on (key, order) and sorted within partitions, so
part files of one key hold consecutive runs in order and reading a key's
folder part by part gives its lines in order.  Writing with dynamic partition
overwrite replaces the folders of the keys written and leaves others alone.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_ordered_text(df: DataFrame, path: str, key: str, order: str, text: str) -> str:
    """Write ``text`` under ``path/<key>=<value>/`` ordered by ``order``; returns ``path``.

    Lines are UTF-8 and each ends with a line feed.  Keys without rows get no folder.
    """
    out = (df.select(key, order, text)
           .repartitionByRange(F.col(key), F.col(order))
           .sortWithinPartitions(key, order)
           .select(key, F.col(text).alias("value")))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("lineSep", "\n").partitionBy(key).text(path))
    return path


def read_ordered_text(spark, path: str, key: str) -> DataFrame:
    """Read back what write_ordered_text wrote: (key, part file, offset-ordered line).

    Returns key, file_name, block_start, line; part files sort by name.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col(key), F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
