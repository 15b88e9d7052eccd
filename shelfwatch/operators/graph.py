"""Path following over link tables (pagination chains, rename chains).

Pointer doubling: a table of jumps starts as the links and is joined with itself
in every round, so its jumps span 1, 2, 4, ... links.  The nodes reached so far
jump along and double in number.  A path of n nodes takes about log2(n) rounds,
each a few distributed joins.  The tables are checkpointed to the session's
checkpoint folder, which cuts the lineage and lets a lost executor be replaced
without replaying earlier rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_root


def follow_links(
    starts: DataFrame, links: DataFrame, keys: Sequence[str], node: str, next_node: str, seq: str = "seq"
) -> DataFrame:
    """All nodes reached from ``starts`` by following ``links``, each once per path.

    ``starts`` holds ``keys`` (the link-table join keys), ``node`` and any
    columns that tell paths apart (for example a chain id).  ``links`` maps
    ``keys + node`` to ``next_node`` (at most one successor per node).  The
    result has the columns of ``starts`` plus ``seq`` (1 at the start).  A path
    ends where there is no link, or before a node that it already visited.
    """
    checkpoint_root(starts.sparkSession)
    path = [c for c in starts.columns if c != node]
    reached = starts.withColumn(seq, F.lit(1)).checkpoint()
    jumps = links.select(*keys, node, F.col(next_node).alias("_to")).checkpoint()
    known, span = reached.count(), 1
    while True:
        landed = reached.join(jumps, [*keys, node]).select(*path, F.col("_to").alias(node), (F.col(seq) + span).alias(seq))
        # A node met again is further along the path: the first visit stays.
        reached = reached.unionByName(landed).groupBy(*path, node).agg(F.min(seq).alias(seq)).checkpoint()
        count = reached.count()
        if count == known:
            return reached
        onward = jumps.select(*keys, F.col(node).alias("_to"), F.col("_to").alias("_beyond"))
        jumps = jumps.join(onward, [*keys, "_to"]).select(*keys, node, F.col("_beyond").alias("_to")).checkpoint()
        known, span = count, 2 * span
