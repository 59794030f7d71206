"""Connected components of a table of links."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` has two bigint columns, ``a`` and ``b``.  Each round, a node takes the
    smallest label among its own and its neighbours', then the label of that label,
    so that long chains shorten by half.  Every round is written to the session's
    checkpoint folder.
    """
    both = links.where("a <> b").select("a", "b")
    edges = materialize(both.unionAll(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(edges.groupBy("a").agg(F.min("b").alias("m"))
                         .select(F.col("a").alias("node"), F.least("a", "m").alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        least = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("least"))
        jump = labels.select(F.col("node").alias("least"), F.col("component").alias("far"))
        after = materialize(least.join(jump, "least", "left")
                            .select("node", F.coalesce(F.least("least", "far"), "least").alias("component"),
                                    F.col("component").alias("before")), "labels")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
