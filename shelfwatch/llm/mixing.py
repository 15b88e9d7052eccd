"""Mix sources of text to target weights.

Every document gets a hash-random key.  Within its source, documents are
ordered by that key, a distributed prefix sum gives each document its place in
the source's run of words, and the mix takes the run up to the source's budget,
starting over when the budget exceeds the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix, as a share of all words.
SHARE = 1.5
#: Most often that a source is repeated.
MOST_EPOCHS = 2.0

#: Random keys of a source are cut into this many ranges for each million documents of the corpus.
_RANGES_PER_MILLION = 64


def word_count(text: Column) -> Column:
    """Number of runs without spaces, tabs or line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to a table of ``source, source_size``.

    The targets add up to ``share`` of all words, in proportion to the weights.
    No target exceeds ``most`` times its source; what such a source cannot take
    is shared among the others by weight.  Sources are weighed in the order of
    their names, null last.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights)) + 1))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    later = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        weighed.withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
        .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
        .withColumn("open_level", F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"])
    )
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("open_level") * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS, seed: int = 7
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken``, one row per
    input row.  ``taken`` counts repeats, so it lies between 0 and ``most``
    times ``size``.  The document that a budget cuts through gives only its
    first words, so each source's words add up to its target, rounded.  Ties
    between keys are broken by ``doc_id``, and reruns give the same result.  A
    null source is a source of its own; null and blank texts have size 0 and
    are never taken; an empty table gives an empty result.

    The prefix sum works on ranges of the random keys: totals per range first,
    then a running sum within each range, so that no task orders a whole source.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stored(sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size")), "document-sizes")
    ranges = 1 + sized.count() * _RANGES_PER_MILLION // 1_000_000
    ranged = sized.withColumn("range", F.shiftright(F.shiftrightunsigned("key", 33) * F.lit(ranges), 31))
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "source", "range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("range_start")
    )
    sources = totals.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    offsets = _join_sources(starts, source_targets(sources, weights, share, most))
    placed = _join_sources(ranged, offsets, "range")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    rest = F.least(F.greatest(budget - F.col("epochs") * F.col("source_size") - F.col("start"), F.lit(0)), "size")
    return (
        placed.withColumn("start", start)
        .withColumn("epochs", epochs)
        .select("doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + rest).alias("taken"))
    )


def _join_sources(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Join on the source, null matching null, and further columns."""
    right = right.withColumnsRenamed({name: f"{name}_right" for name in ("source", *more)})
    match = left["source"].eqNullSafe(right["source_right"])
    for name in more:
        match = match & (left[name] == right[f"{name}_right"])
    return left.join(right, match).drop(*(f"{name}_right" for name in ("source", *more)))
