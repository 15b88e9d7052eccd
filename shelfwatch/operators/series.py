"""Per-variant stock series: collapse snapshots, difference them, close days.

Physical shape of every job built from these pieces:

1. ``collapse_snapshot`` spreads the rows by product and stamp and merges them
   where they arrive.  A product's rows stay together and compress well.  Hardly any rows share key and stamp, so aggregating before the
   shuffle would only sort whole files: Parquet packs millions of rows into
   one scan task.  One variant's listings in one snapshot are at most
   a few per listing page and meet in one task.
2. ``by_variant`` hash-partitions the collapsed rows by the variant key once.
   Every later window (``partitionBy(key)``) and every aggregation keyed by the
   variant plus something else (day, weekday, month) is then satisfied by that
   one partitioning, so no further exchange is planned.

A variant's collapsed series holds one row per snapshot run, so its size is
bounded by the time span of the history, not by the size of the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import (
    last_non_null,
    month_name,
    units_added,
    units_sold,
    weekday_name,
)
from shelfwatch.schemas import KEY, ORDER, SOURCE, STAMP

# Columns that collapse to their last non-null value within a snapshot.
ATTRIBUTE_COLUMNS = (
    "Variant_Price",
    "Product_Handle",
    "Product_Title_HE",
    "Product_Available",
    "Variant_Available",
)

# All that a collapsed series is made from.
LISTING_COLUMNS = (*KEY, STAMP, ORDER, "Variant_Qty", *ATTRIBUTE_COLUMNS)

# Stored history for one partition: up to a few hundred thousand listings, which take one to ten bytes each.
PARTITION_BYTES = 1 << 19

# A shuffle into at most this many partitions writes rows as they come.  Into more, Spark first
# gathers all rows of a scan task in memory, which takes far more than the partitions save.
DIRECT_PARTITIONS = 200

# Stored history from which on a partition is too large to keep to that number.
LARGE_PARTITION_BYTES = 1 << 24


def key_complete(history: DataFrame) -> DataFrame:
    """Rows that identify a variant at a point in time.

    Drops rows with a null id, a null or empty variant title, or a null stamp.
    Titles are compared exactly, so no trimming happens here.
    """
    return history.where(
        F.col("Product_ID").isNotNull()
        & F.col("Variant_Title").isNotNull()
        & (F.col("Variant_Title") != "")
        & F.col(STAMP).isNotNull()
    )


def partition_count(df: DataFrame) -> int:
    """Partitions to work on ``df`` in: the session's number, or more if its input is large.

    Each gets ``PARTITION_BYTES`` of stored input.  A history that would need more
    than ``DIRECT_PARTITIONS`` has larger ones instead, up to ``LARGE_PARTITION_BYTES``.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = [leaves.apply(i) for i in range(leaves.size())]
    # Only stored files have a known size; for other inputs Spark may name any number.
    known = sum(int(leaf.stats().sizeInBytes()) for leaf in inputs if leaf.nodeName() == "LogicalRelation")
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, min(known // PARTITION_BYTES, DIRECT_PARTITIONS), known // LARGE_PARTITION_BYTES)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` into ``partition_count`` partitions.

    The number is given outright because adaptive execution merges partitions by
    their compressed size.  Series compress so well that a merged partition of
    modest size holds millions of rows, all of which the next step sorts in memory.
    """
    return df.repartition(partition_count(df), *columns)


def listing_order(history: DataFrame) -> Column:
    """Order of a snapshot's rows: by ``row_seq``; of several files the greater path is later."""
    return F.struct(ORDER, SOURCE) if SOURCE in history.columns else F.col(ORDER)


def collapse_snapshot(
    history: DataFrame,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per variant and snapshot stamp.

    Repeated listings of a variant in one snapshot are merged: quantities are
    summed (an all-null quantity counts as 0), every other column takes its
    last non-null value in file order (``listing_order``), and ``n_rows`` counts the
    merged rows.
    """
    aggs: list[Column] = [
        F.coalesce(F.sum("Variant_Qty"), F.lit(0)).cast("long").alias("Variant_Qty")
    ]
    aggs += [last_non_null(c, listing_order(history)).alias(c) for c in (*attributes, *extra)]
    aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return spread(key_complete(history), "Product_ID", STAMP).groupBy(*KEY, STAMP).agg(*aggs)


def by_variant(df: DataFrame) -> DataFrame:
    """Hash-partition by the variant key so later windows and groupings reuse it."""
    return spread(df, *KEY)


def variant_window() -> Window:
    return Window.partitionBy(*KEY).orderBy(STAMP)


def stock_movements(collapsed: DataFrame) -> DataFrame:
    """Change of each variant's stock since its previous snapshot.

    The first snapshot of a variant is a baseline: its change is null and it
    counts neither as a sale nor as a restock.  Gaps of any length are spanned.
    """
    w = variant_window()
    prev_qty = F.lag("Variant_Qty").over(w)
    return (
        collapsed.withColumn("prev_timestamp", F.lag(STAMP).over(w))
        .withColumn("prev_qty", prev_qty)
        .withColumn("qty_change", (F.col("Variant_Qty") - F.col("prev_qty")).cast("long"))
        .withColumn("units_sold", units_sold("qty_change"))
        .withColumn("units_added", units_added("qty_change"))
    )


def daily_close(collapsed: DataFrame, attributes: Sequence[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Per variant and calendar day, each column's last non-null value of the day.

    ``Snapshot_Timestamp`` becomes the day's latest stamp; other columns may
    come from different stamps of the same day.
    """
    return collapsed.groupBy(*KEY, F.to_date(STAMP).alias("close_date")).agg(
        F.max(STAMP).alias(STAMP),
        last_non_null("Variant_Qty", STAMP).alias("Variant_Qty"),
        *[last_non_null(c, STAMP).alias(c) for c in attributes],
    )


def daily_sales(daily: DataFrame) -> DataFrame:
    """Units sold per variant and observed day from the change in closing stock.

    The first observed day has change 0; a sale is dated to the later day.
    """
    w = Window.partitionBy(*KEY).orderBy("close_date")
    change = F.coalesce(F.col("Variant_Qty") - F.lag("Variant_Qty").over(w), F.lit(0))
    return (
        daily.withColumn("qty_change", change.cast("long"))
        .withColumn("qty_sold", units_sold("qty_change"))
        .withColumn("Weekday", weekday_name("close_date"))
        .withColumn("Month", month_name("close_date"))
    )


def latest_quantity(collapsed: DataFrame) -> DataFrame:
    """Each variant's quantity at its greatest stamp, delisted variants included."""
    return collapsed.groupBy(*KEY).agg(
        F.max(STAMP).alias("last_seen"),
        F.max_by("Variant_Qty", STAMP).alias("Variant_Qty"),
    )


def latest_attributes(daily: DataFrame, attributes: Sequence[str] | None = None) -> DataFrame:
    """Last non-null handle, title and flags over a variant's daily closes."""
    cols = attributes or ("Product_Handle", "Product_Title_HE", "Product_Available", "Variant_Available")
    return daily.groupBy(*KEY).agg(*[last_non_null(c, "close_date").alias(c) for c in cols])


def weekday_sales(sales: DataFrame) -> DataFrame:
    """Units sold per variant and weekday name on which it was observed."""
    return sales.groupBy(*KEY, "Weekday").agg(F.sum("qty_sold").cast("long").alias("qty_sold"))


def month_sales(sales: DataFrame) -> DataFrame:
    """Units sold per variant and month name, the same month of all years pooled."""
    return sales.groupBy(*KEY, "Month").agg(F.sum("qty_sold").cast("long").alias("qty_sold"))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Units sold per variant and calendar month, years kept apart."""
    return sales.groupBy(*KEY, F.trunc("close_date", "month").alias("month_start")).agg(
        F.sum("qty_sold").cast("long").alias("qty_sold")
    )


def period_sales(sales: DataFrame) -> DataFrame:
    """Weekday and month totals in one pass: each day feeds one row of each type.

    Equivalent to stacking ``weekday_sales`` and ``month_sales`` but scans and
    aggregates the daily rows once.
    """
    periods = F.explode(
        F.array(
            F.struct(F.lit("Weekday").alias("Type"), F.col("Weekday").alias("Time_Dimension")),
            F.struct(F.lit("Month").alias("Type"), F.col("Month").alias("Time_Dimension")),
        )
    )
    return (
        sales.select(*KEY, "qty_sold", periods.alias("p"))
        .groupBy(*KEY, "p.Type", "p.Time_Dimension")
        .agg(F.sum("qty_sold").cast("long").alias("qty_sold_total"))
    )
