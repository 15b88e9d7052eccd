"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node, component``.

    ``links`` has two columns of numbers ``a`` and ``b``, in any order and with
    repeats.  Nodes without a link do not appear.  Every round points each
    node's neighbours to the smallest of them, first the larger neighbours and
    then the smaller ones, until all components are stars.  Each round only
    takes minima and joins on the node, so a node with very many links is
    combined before the shuffle and never gathered in one task.
    """
    pairs = links.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    pairs = stored(pairs, "component-links")
    state = None
    while True:
        both = pairs.union(pairs.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        pairs = (
            both.where("other > node")
            .join(least, "node")
            .select(F.col("least").alias("low"), F.col("other").alias("high"))
            .where("low != high")
            .distinct()
        )
        pairs = (
            pairs.join(pairs.groupBy("high").agg(F.min("low").alias("least")), "high")
            .select(F.col("least").alias("low"), F.explode(F.array("high", "low")).alias("high"))
            .where("low != high")
            .distinct()
        )
        pairs = stored(pairs, "component-links")
        now = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(low, high))")).first()
        if now == state:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select("low", "low").distinct()
            )
        state = now
