"""Stock series freed of known distortions, and the reports built on them.

The plain reports add up repeated listings, take an unreadable quantity for a
sell-out and start anew when a variant is renamed.  Here a listing repeated in one
snapshot counts once, snapshots without a readable quantity are skipped, and all
titles of a rename chain form one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import last_non_null, units_added, units_sold
from shelfwatch.operators import intervals, series
from shelfwatch.schemas import KEY, REPORT_MONEY, REPORT_PRICE, STAMP

SERIES = ("Product_ID", "root_title")


def corrected_series(history: DataFrame) -> DataFrame:
    """One row per variant and snapshot, placed in the series of its rename chain.

    ``quantity`` is the last readable one of the snapshot.  ``units_sold`` and
    ``units_added`` are its change since the series' previous readable quantity
    (``prev_quantity`` at ``prev_stamp``), null where either is missing.
    ``reported_sold`` and ``reported_added`` are the changes that the inventory
    report counts, and ``Variant_Price`` is that report's price of the variant.
    """
    listed = history.withColumn("quantity", F.col("Variant_Qty"))
    collapsed = series.collapse_snapshot(listed, attributes=("Variant_Price",), extra=("quantity",))
    latest_price = last_non_null("Variant_Price", STAMP).over(Window.partitionBy(*KEY))
    reported = series.stock_movements(series.by_variant(collapsed)).select(
        *KEY,
        STAMP,
        "quantity",
        F.bround(latest_price, 2).cast(REPORT_PRICE).alias("Variant_Price"),
        F.col("units_sold").alias("reported_sold"),
        F.col("units_added").alias("reported_added"),
    )
    roots = intervals.variant_rename_links(history).select(*KEY, "root_title")
    before = Window.partitionBy(*SERIES).orderBy(STAMP).rowsBetween(Window.unboundedPreceding, -1)
    readable = F.when(F.col("quantity").isNotNull(), F.col(STAMP))
    return (
        reported.join(roots, list(KEY))
        .withColumn("prev_quantity", F.last("quantity", ignorenulls=True).over(before))
        .withColumn("prev_stamp", F.last(readable, ignorenulls=True).over(before))
        .withColumn("change", F.col("quantity") - F.col("prev_quantity"))
        .withColumn("units_sold", F.when(F.col("change").isNotNull(), units_sold("change")))
        .withColumn("units_added", F.when(F.col("change").isNotNull(), units_added("change")))
        .drop("change")
    )


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def _series_totals(corrected: DataFrame) -> DataFrame:
    return corrected.groupBy(*SERIES).agg(
        F.max_by("Variant_Title", STAMP).alias("Variant_Title"),
        _total("units_sold").alias("Total_Sales"),
        _total("units_added").alias("Total_Added"),
        last_non_null("quantity", STAMP).alias("Variant_Qty"),
        _total("reported_sold").alias("reported_sales"),
        _total("reported_added").alias("reported_added"),
        F.max_by("Variant_Price", STAMP).alias("Variant_Price"),
    )


def corrected_sales(history: DataFrame) -> DataFrame:
    """Units sold and restocked per series, beside the totals that the inventory report gives.

    ``Variant_Title`` is the latest title.  A series without a readable quantity
    has totals of 0 and a null ``Variant_Qty``.
    """
    return _series_totals(corrected_series(history)).drop("Variant_Price")


def lost_sales(history: DataFrame) -> DataFrame:
    """Units and revenue that each series probably lost while it was out of stock.

    The time between two readable quantities is in stock if the earlier one is
    above 0.  The rate of sales in that time is carried over to the time out of
    stock; what was sold then on back-order is not lost.  Without any time in
    stock there is no rate, and the losses are null.
    """
    seconds = F.timestamp_diff("SECOND", F.col("prev_stamp"), F.col(STAMP))
    spans = corrected_series(history).withColumn("days", F.when(F.col("quantity").isNotNull(), seconds) / 86400.0)
    in_stock = F.col("prev_quantity") > 0

    def total(condition: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    totals = spans.groupBy(*SERIES).agg(
        F.max_by("Variant_Title", STAMP).alias("Variant_Title"),
        F.max_by("Variant_Price", STAMP).alias("price"),
        total(in_stock, "days").alias("days_in_stock"),
        total(~in_stock, "days").alias("days_out"),
        total(in_stock, "units_sold").alias("sold"),
        total(~in_stock, "units_sold").alias("back_ordered"),
    )
    rate = F.when(F.col("days_in_stock") > 0, F.col("sold") / F.col("days_in_stock"))
    lost = F.col("units_per_day") * F.col("days_out") - F.col("back_ordered")
    return (
        totals.where("days_out > 0")
        .withColumn("units_per_day", rate)
        .withColumn("lost_units", F.when(lost > 0, lost).when(lost.isNotNull(), 0.0))
        .withColumn("lost_revenue", F.col("lost_units") * F.col("price").cast("double"))
        .drop("price", "sold", "back_ordered")
    )


def _daily_changes(corrected: DataFrame) -> DataFrame:
    """``Product_ID, days``: sales and restocks of every date from the first to the last readable one.

    Dates without a readable quantity have nulls, so that a missed run doesn't
    look like a day without sales.
    """
    observed = (
        corrected.where("quantity is not null")
        .groupBy("Product_ID", F.to_date(STAMP).alias("move_date"))
        .agg(_total("units_sold").alias("units_sold"), _total("units_added").alias("units_added"))
    )
    following = F.lead("move_date").over(Window.partitionBy("Product_ID").orderBy("move_date"))
    day = F.struct("move_date", "units_sold", "units_added")

    def unknown(date: Column) -> Column:
        nothing = F.lit(None).cast("long")
        return F.struct(date.alias("move_date"), nothing.alias("units_sold"), nothing.alias("units_added"))

    missed = F.sequence(F.date_add("move_date", 1), F.date_sub("following", 1))
    with_gap = F.concat(F.array(day), F.transform(missed, unknown))
    stretch = F.when(F.date_diff("following", "move_date") > 1, with_gap).otherwise(F.array(day))
    stretches = observed.withColumn("following", following).select("Product_ID", stretch.alias("stretch"))
    return stretches.groupBy("Product_ID").agg(F.flatten(F.sort_array(F.collect_list("stretch"))).alias("days"))


def dashboard_feed(history: DataFrame, corrected: DataFrame) -> DataFrame:
    """One record per product with its corrected totals, variants and daily series.

    ``corrected`` holds the rows of ``corrected_series`` for the same history;
    it is read twice, so store it first.  Sums leave out nulls and are null when
    nothing is known.  ``days`` is empty without a readable quantity.
    """
    last_stamp = history.agg(F.max(STAMP)).scalar()
    order = F.struct(F.col(STAMP), series.listing_order(history))
    products = series.key_complete(history).groupBy("Product_ID").agg(
        last_non_null("Product_Handle", order).alias("Product_Handle"),
        last_non_null("Product_Title_HE", order).alias("Product_Title_HE"),
        F.max(STAMP).alias("last_seen"),
    )
    variants = _series_totals(corrected).withColumn("Revenue", (F.col("Total_Sales") * F.col("Variant_Price")).cast(REPORT_MONEY))
    fields = ("Variant_Title", "Total_Sales", "Total_Added", "Variant_Qty", "Variant_Price", "Revenue")
    totals = variants.groupBy("Product_ID").agg(
        *[F.sum(c).cast(variants.schema[c].dataType).alias(c) for c in ("Total_Sales", "Total_Added", "Variant_Qty", "Revenue")],
        F.sort_array(F.collect_list(F.struct(*fields))).alias("variants"),
    )
    no_days = F.array().cast("array<struct<move_date:date,units_sold:bigint,units_added:bigint>>")
    return (
        products.join(totals, "Product_ID")
        .join(_daily_changes(corrected), "Product_ID", "left")
        .select(
            "Product_ID", "Product_Handle", "Product_Title_HE",
            (F.col("last_seen") == last_stamp).alias("in_catalog"),
            "Total_Sales", "Total_Added", "Variant_Qty", "Revenue", "variants",
            F.coalesce("days", no_days).alias("days"),
        )
    )
