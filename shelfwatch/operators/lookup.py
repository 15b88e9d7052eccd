"""As-of lookup: crawled variants beside their latest earlier row in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.series import key_complete
from shelfwatch.schemas import KEY, ORDER, STAMP

RUN = "run_at"


def changed_since_history(crawled: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """Crawled variants whose quantity, price or flag differs from their latest earlier row in ``history``.

    ``crawled`` holds typed lines of product pages, ``runs`` the crawl runs (any
    table with ``run_at``; there are a few runs a day).  Of a variant's lines in
    one run the first by page, object and place counts.  The earlier row is the
    one with the latest stamp before the run, there the greatest ``row_seq``;
    variants without one give no row.  A null differs from a value.

    There is no range join.  Every history row belongs to the first run after
    it, and of a variant's rows only the latest before each run is kept, which
    is aggregated before the shuffle.  One window over these and the crawled
    rows then carries the latest one on to each run.
    """
    now = F.struct("Variant_Qty", "Variant_Price", "Variant_Available").alias("now")
    known = crawled.where("Product_ID is not null and Variant_Title != '' and Variant_Available is not null")
    new = known.groupBy(RUN, *KEY).agg(F.min_by(now, F.struct("url", "block_seq", "variant_seq")).alias("now"))

    schedule = runs.agg(F.sort_array(F.collect_set(RUN))).scalar()
    next_run = F.get(F.filter("runs", lambda run: run > F.col(STAMP)), 0)
    row = F.struct(STAMP, "Variant_Qty", "Variant_Price", "Variant_Available")
    old = (
        key_complete(history)
        .withColumn("runs", schedule)
        .select(*KEY, next_run.alias(RUN), row.alias("row"), F.struct(STAMP, ORDER).alias("place"))
        .where(F.col(RUN).isNotNull())
        .groupBy(RUN, *KEY)
        .agg(F.max_by("row", "place").alias("old"))
    )
    both = new.unionByName(old, allowMissingColumns=True).groupBy(RUN, *KEY).agg(F.max("now").alias("now"), F.max("old").alias("old"))
    latest = F.last("old", ignorenulls=True).over(Window.partitionBy(*KEY).orderBy(RUN))
    found = both.withColumn("old", latest).where("now is not null and old is not null")
    return found.select(
        RUN,
        *KEY,
        f"old.{STAMP}",
        F.col("old.Variant_Qty").alias("old_qty"),
        F.col("now.Variant_Qty").alias("new_qty"),
        F.col("old.Variant_Price").alias("old_price"),
        F.col("now.Variant_Price").alias("new_price"),
        F.col("old.Variant_Available").alias("old_available"),
        F.col("now.Variant_Available").alias("new_available"),
    ).where("not (old_qty <=> new_qty and old_price <=> new_price and old_available <=> new_available)")
