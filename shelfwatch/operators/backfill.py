"""Fill history columns that older snapshot files lacked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import published_date, published_time, tags_array
from shelfwatch.operators.series import listing_order
from shelfwatch.schemas import STAMP


def _next_tags(history: DataFrame) -> DataFrame:
    """``Product_ID, Snapshot_Timestamp, next_tags``: the first tags known after each snapshot of a product."""
    known = F.when(F.col("Tags").isNotNull(), listing_order(history))
    runs = history.where("Product_ID is not null").groupBy("Product_ID", STAMP).agg(F.min_by("Tags", known).alias("tags"))
    # Later snapshots come first, so the last value met is the nearest one.
    later = Window.partitionBy("Product_ID").orderBy(F.desc(STAMP)).rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("Product_ID", STAMP, F.last("tags", ignorenulls=True).over(later).alias("next_tags"))


def backfilled_history(history: DataFrame) -> DataFrame:
    """The same rows with nulls in the tag and publication columns filled.

    Missing ``Tags`` are those that the product's next snapshot with tags has;
    the empty text means that it had none.  ``Tags_List`` follows from ``Tags``
    and is empty where they stay unknown.  ``Published_Date`` and
    ``Published_Time`` are ``Published_At`` in the shop's local time.  Only rows
    without tags are shuffled, and filling a filled history changes nothing.
    """
    untagged = history.where("Tags is null").join(_next_tags(history), ["Product_ID", STAMP], "left")
    untagged = untagged.withColumn("Tags", F.col("next_tags")).select(*history.columns)
    listed = F.when(F.col("Tags").isNull(), F.array().cast("array<string>")).otherwise(tags_array("Tags"))
    return history.where("Tags is not null").unionByName(untagged).withColumns(
        {
            "Tags_List": F.coalesce("Tags_List", listed),
            "Published_Date": F.coalesce("Published_Date", published_date("Published_At")),
            "Published_Time": F.coalesce("Published_Time", published_time("Published_At")),
        }
    )
