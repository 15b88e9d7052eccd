"""Runs, intervals and transitions in the per-variant series.

All of these are gaps-and-islands problems solved with windows partitioned by
the variant key: a running sum over "something changed here" flags numbers the
islands, and one aggregation per island describes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators import series
from shelfwatch.operators.graph import follow_links
from shelfwatch.schemas import KEY, STAMP


def run_schedule(history: DataFrame) -> DataFrame:
    """Distinct snapshot stamps with the previous and next stamp of the history.

    The schedule holds one row per crawl run, so its size follows the time
    span of the history (a few runs a day), not the size of the catalog; the
    un-partitioned window over it runs on that small table only.
    """
    stamps = history.where(F.col(STAMP).isNotNull()).select(STAMP).distinct()
    w = Window.orderBy(STAMP)
    return stamps.select(
        STAMP,
        F.lag(STAMP).over(w).alias("prev_stamp"),
        F.lead(STAMP).over(w).alias("next_stamp"),
    )


def missed_runs(history: DataFrame, max_gap_hours: float = 24.0) -> DataFrame:
    """Consecutive runs more than ``max_gap_hours`` apart."""
    sched = run_schedule(history)
    # Stamps are naive wall-clock times: take their difference as such, not
    # through the session time zone (which would shift it across DST changes).
    hours = F.timestamp_diff("SECOND", F.col("prev_stamp"), F.col(STAMP)) / 3600.0
    return (
        sched.where(F.col("prev_stamp").isNotNull())
        .select(
            F.col("prev_stamp").alias("gap_start"),
            F.col(STAMP).alias("gap_end"),
            hours.cast("double").alias("gap_hours"),
        )
        .where(F.col("gap_hours") > max_gap_hours)
    )


def catalog_changes(history: DataFrame) -> DataFrame:
    """Variants added to or removed from the catalog between consecutive runs.

    A variant present at a run but not at the run before is ``added`` there;
    one present at a run but not at the next is ``removed`` at that next run.
    """
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    w = series.variant_window()
    own = collapsed.select(
        *KEY,
        STAMP,
        F.lag(STAMP).over(w).alias("own_prev"),
        F.lead(STAMP).over(w).alias("own_next"),
    )
    sched = run_schedule(history)
    marked = own.join(sched, STAMP, "inner")
    added = marked.where(
        F.col("prev_stamp").isNotNull() & ~F.col("own_prev").eqNullSafe(F.col("prev_stamp"))
    ).select(STAMP, *KEY, F.lit("added").alias("change"))
    removed = marked.where(
        F.col("next_stamp").isNotNull() & ~F.col("own_next").eqNullSafe(F.col("next_stamp"))
    ).select(F.col("next_stamp").alias(STAMP), *KEY, F.lit("removed").alias("change"))
    return added.unionByName(removed)


def price_change_log(history: DataFrame) -> DataFrame:
    """Every change of a variant's price between its priced snapshots."""
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=("Variant_Price",)))
    priced = collapsed.where(F.col("Variant_Price").isNotNull())
    old = F.lag("Variant_Price").over(series.variant_window())
    return (
        priced.select(*KEY, STAMP, old.alias("old_price"), F.col("Variant_Price").alias("new_price"))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    )


def restock_events(movements: DataFrame) -> DataFrame:
    """Rises in stock between consecutive snapshots."""
    return movements.where(F.col("units_added") > 0).select(
        *KEY,
        STAMP,
        "prev_timestamp",
        F.col("prev_qty").alias("qty_before"),
        F.col("Variant_Qty").alias("qty_after"),
        "units_added",
    )


def stockout_periods(history: DataFrame) -> DataFrame:
    """Maximal runs of snapshots with stock at or below zero, with the snapshot
    at which the variant came back (null while it is still out)."""
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    w = series.variant_window()
    out = F.col("Variant_Qty") <= 0
    flagged = collapsed.select(
        *KEY,
        STAMP,
        "Variant_Qty",
        out.alias("is_out"),
        F.lead(STAMP).over(w).alias("next_stamp"),
        F.coalesce(F.lag(out).over(w), F.lit(False)).alias("was_out"),
    )
    starts = (F.col("is_out") & ~F.col("was_out")).cast("int")
    numbered = flagged.withColumn(
        "run_id", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.where("is_out")
        .groupBy(*KEY, "run_id")
        .agg(
            F.min(STAMP).alias("out_from"),
            F.max_by("next_stamp", STAMP).alias("back_at"),
            F.count(F.lit(1)).alias("n_snapshots"),
            F.min("Variant_Qty").alias("min_qty"),
        )
        .drop("run_id")
    )


SCD_COLUMNS = ("Variant_Price", "Product_Title_HE", "Product_Handle", "Product_Available", "Variant_Available")


def attribute_intervals(collapsed: DataFrame, columns=SCD_COLUMNS) -> DataFrame:
    """Slowly changing dimension: one row per interval of unchanged attributes.

    ``collapsed`` must be partitioned by the variant key.  A null differs from
    a value and equals another null.
    """
    w = series.variant_window()
    changed: Column = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(STAMP).over(w).isNull()
    # All snapshots of an interval have the attributes of the first.
    starts = collapsed.withColumn("starts", first | changed).where("starts")
    end = F.lead(STAMP).over(w)
    return starts.select(
        *KEY,
        F.col(STAMP).alias("valid_from"),
        end.alias("valid_to"),
        end.isNull().alias("is_current"),
        *columns,
    )


def variant_attribute_history(history: DataFrame) -> DataFrame:
    collapsed = series.by_variant(series.collapse_snapshot(history))
    return attribute_intervals(collapsed)


def merged_intervals(
    current: DataFrame, points: DataFrame, replaced: DataFrame, observed: DataFrame | None, columns=SCD_COLUMNS
) -> DataFrame:
    """Attribute intervals after new observations are spliced into them.

    ``current`` holds intervals as ``attribute_intervals`` returns them,
    ``points`` the new collapsed snapshots and ``replaced`` the key and stamp of
    observations that they replace or that are gone.  Only the beginnings of
    intervals matter: a new observation can begin one, and so can the
    observation right after it.  Where that one lies inside an old interval, it
    is looked up in ``observed``, the key and stamp of every observation;
    None will do if all new stamps are later than all old ones.

    The snapshots behind the old intervals are not read.
    """
    spot = [*KEY, STAMP]
    values = F.struct(*columns)
    none = F.lit(None)
    changed = points.select(*spot).unionByName(replaced.select(*spot))
    events = (
        current.select(*KEY, F.col("valid_from").alias(STAMP), values.alias("old"), none.alias("new"), F.lit(False).alias("changed"))
        .unionByName(points.select(*spot, none.alias("old"), values.alias("new"), F.lit(True).alias("changed")))
        .unionByName(replaced.select(*spot, none.alias("old"), none.alias("new"), F.lit(True).alias("changed")))
    )
    if observed is not None:
        first = changed.agg(F.min(STAMP)).scalar()
        marked = (
            observed.select(*spot, F.lit(False).alias("changed")).where(F.col(STAMP) >= first)
            .unionByName(changed.withColumn("changed", F.lit(True)))
            .groupBy(*spot).agg(F.max("changed").alias("changed"))
        )
        following = series.by_variant(marked).withColumn("after", F.lag("changed").over(series.variant_window()))
        events = events.unionByName(
            following.where("after and not changed").select(*spot, none.alias("old"), none.alias("new"), F.lit(False).alias("changed"))
        )
    w = series.variant_window()
    known = (
        series.by_variant(events).groupBy(*spot)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"), F.max("changed").alias("changed"))
        .withColumn("before", F.last("old", ignorenulls=True).over(w))
        .withColumn("now", F.when(F.col("changed"), F.col("new")).otherwise(F.col("before")))
        .where(F.col("now").isNotNull())
    )
    previous = F.lag("now").over(w)
    begins = known.withColumn("begins", previous.isNull() | ~F.col("now").eqNullSafe(previous)).where("begins")
    end = F.lead(STAMP).over(w)
    return begins.select(
        *KEY, F.col(STAMP).alias("valid_from"), end.alias("valid_to"), end.isNull().alias("is_current"), "now.*"
    )


def variant_lifecycle(history: DataFrame) -> DataFrame:
    """First and last sighting, snapshot and day counts, and presence in the latest run."""
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    latest = history.agg(F.max(STAMP)).scalar()
    days = collapsed.groupBy(*KEY, F.to_date(STAMP).alias("day")).agg(
        F.min(STAMP).alias("first_seen"), F.max(STAMP).alias("last_seen"), F.count(F.lit(1)).alias("n_snapshots")
    )
    return (
        days.groupBy(*KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .withColumn("in_latest", F.coalesce(F.col("last_seen") == latest, F.lit(False)))
    )


def stock_exceptions(history: DataFrame) -> DataFrame:
    """Variants whose latest state shows negative stock, or availability without stock."""
    collapsed = series.collapse_snapshot(history, attributes=("Variant_Available",))
    latest = collapsed.groupBy(*KEY).agg(
        F.max(STAMP).alias(STAMP),
        F.max_by("Variant_Qty", STAMP).alias("Variant_Qty"),
        F.max_by("Variant_Available", STAMP).alias("Variant_Available"),
    )
    kinds = F.filter(
        F.array(
            F.when(F.col("Variant_Qty") < 0, F.lit("negative_stock")),
            F.when(
                F.coalesce(F.col("Variant_Available"), F.lit(False)) & (F.col("Variant_Qty") <= 0),
                F.lit("available_without_stock"),
            ),
        ),
        lambda k: k.isNotNull(),
    )
    return latest.select(*KEY, F.explode(kinds).alias("kind"), STAMP, "Variant_Qty")


def variant_rename_links(history: DataFrame) -> DataFrame:
    """Link each variant title to the first title of its rename chain.

    Within a product, title A is renamed to B when A's last run is directly
    followed (next run in which the product has rows) by B's first run, and
    no other title of the product ends at A's last run or starts at B's
    first run.
    """
    collapsed = series.collapse_snapshot(history, attributes=())
    spans = collapsed.groupBy(*KEY).agg(F.min(STAMP).alias("first_seen"), F.max(STAMP).alias("last_seen"))
    product_runs = collapsed.select("Product_ID", STAMP).distinct()
    pr_next = product_runs.select(
        "Product_ID",
        STAMP,
        F.lead(STAMP).over(Window.partitionBy("Product_ID").orderBy(STAMP)).alias("next_run"),
    )
    ends = spans.groupBy("Product_ID", F.col("last_seen").alias(STAMP)).agg(
        F.count(F.lit(1)).alias("n_end"), F.first("Variant_Title").alias("from_title")
    )
    starts = spans.groupBy("Product_ID", F.col("first_seen").alias("next_run")).agg(
        F.count(F.lit(1)).alias("n_start"), F.first("Variant_Title").alias("to_title")
    )
    links = (
        ends.where("n_end = 1")
        .join(pr_next, ["Product_ID", STAMP])
        .join(starts.where("n_start = 1"), ["Product_ID", "next_run"])
        .select("Product_ID", "from_title", "to_title")
    )
    roots = spans.join(
        links.select("Product_ID", F.col("to_title").alias("Variant_Title")),
        list(KEY),
        "left_anti",
    ).select(*KEY, F.col("Variant_Title").alias("root_title"))
    walked = follow_links(
        roots,
        links.withColumnRenamed("from_title", "Variant_Title"),
        keys=["Product_ID"],
        node="Variant_Title",
        next_node="to_title",
        seq="chain_pos",
    )
    return walked.select(*KEY, "root_title", F.col("chain_pos").cast("int").alias("chain_pos"))
