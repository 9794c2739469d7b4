"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a long, b long).

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains halve.  Runs until nothing changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = checkpointed(both.filter("a <> b").distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node"))
                              .agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")))
    total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
    while total is not None:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                    .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select("node", F.least("component", "near").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        labels = checkpointed(closer.join(further, "via").select("node", F.least("via", "next").alias("component")))
        before, total = total, labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            break
    return labels
