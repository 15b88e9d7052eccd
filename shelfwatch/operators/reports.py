"""Per-variant and per-product reports built on the stock series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import (
    inventory_value,
    last_non_null,
    refund_liability,
    variant_key,
)
from shelfwatch.operators import series
from shelfwatch.schemas import (
    INVENTORY_REPORT_COLUMNS,
    KEY,
    REPORT_MONEY,
    REPORT_PRICE,
    STAMP,
)


def variant_totals(movements: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """All-time sales and restocks per variant, with its latest state.

    The latest quantity is taken with ``max_by`` inside the same aggregation,
    so no separate "latest row" join is needed.  ``extra`` columns are carried
    as their last non-null value.
    """
    return movements.groupBy(*KEY).agg(
        F.sum("units_sold").cast("long").alias("Total_Sales"),
        F.sum("units_added").cast("long").alias("Total_Added"),
        last_non_null("Variant_Price", STAMP).alias("Variant_Price"),
        last_non_null("Product_Handle", STAMP).alias("Product_Handle"),
        last_non_null("Product_Title_HE", STAMP).alias("Product_Title_HE"),
        F.max_by("Variant_Qty", STAMP).alias("Variant_Qty"),
        *[last_non_null(c, STAMP).alias(c) for c in extra],
    )


def valuation(totals: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Revenue at the latest price, stock value and refund liability.

    The price is rounded half-even to cents first; a null price leaves the
    amount that applies null.
    """
    price = F.bround("Variant_Price", 2).cast(REPORT_PRICE)
    return (
        totals.withColumn("Variant_Price", price)
        .withColumn("Product_Variant_ID", variant_key("Product_ID", "Variant_Title"))
        .withColumn("Revenue", (F.col("Total_Sales") * F.col("Variant_Price")).cast(REPORT_MONEY))
        .withColumn(
            "Inventory_Value",
            inventory_value("Variant_Qty", "Variant_Price").cast(REPORT_MONEY),
        )
        .withColumn(
            "Refund_Liability",
            refund_liability("Variant_Qty", "Variant_Price").cast(REPORT_MONEY),
        )
        .select(*INVENTORY_REPORT_COLUMNS, *extra)
    )


def inventory_changes(history: DataFrame) -> DataFrame:
    """Movement and valuation per variant: the inventory report."""
    return inventory_of_series(series.by_variant(series.collapse_snapshot(history)))


def inventory_of_series(collapsed: DataFrame) -> DataFrame:
    """The inventory report of a collapsed series that is already partitioned by variant."""
    return valuation(variant_totals(series.stock_movements(collapsed)))


def movements_by_product(movements: DataFrame) -> DataFrame:
    """Units sold and restocked per product and observed day.

    Sales and restocks are added up apart: a restock of one variant doesn't
    hide a sale of another, nor does one later that day.
    """
    return movements.groupBy("Product_ID", F.to_date(STAMP).alias("move_date")).agg(
        F.sum("units_sold").cast("long").alias("units_sold"), F.sum("units_added").cast("long").alias("units_added")
    )


def price_period_sales(history: DataFrame) -> DataFrame:
    """Units sold during each period in which a variant's price stayed the same.

    A period starts at the first known price and at every change.  Snapshots
    without a price belong to the period under way, those before the first
    price to none.  The last period ends at the variant's last snapshot.
    ``units_per_day`` is null for a period without duration.
    """
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=("Variant_Price",)))
    w = series.variant_window()
    known = F.last("Variant_Price", ignorenulls=True)
    priced = series.stock_movements(collapsed).select(
        *KEY, STAMP, "units_sold", known.over(w).alias("price"),
        known.over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("price_before"),
    )
    starts = (F.col("price").isNotNull() & ~F.col("price").eqNullSafe(F.col("price_before"))).cast("int")
    periods = (
        priced.withColumn("period", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("period > 0")
        .groupBy(*KEY, "period")
        .agg(
            F.min(STAMP).alias("price_from"),
            F.max(STAMP).alias("last_stamp"),
            F.any_value("price").alias("Variant_Price"),
            F.sum("units_sold").cast("long").alias("units_sold"),
        )
    )
    following = F.lead("price_from").over(Window.partitionBy(*KEY).orderBy("price_from"))
    days = F.timestamp_diff("SECOND", F.col("price_from"), F.col("price_to")) / 86400.0
    return periods.withColumn("price_to", F.coalesce(following, "last_stamp")).select(
        *KEY, "price_from", "price_to", "Variant_Price", "units_sold",
        F.when(days > 0, F.col("units_sold") / days).alias("units_per_day"),
    )


def stock_ageing(history: DataFrame) -> DataFrame:
    """When the units of each variant still in stock arrived, and what they are worth.

    Units leave in the order in which they arrived, so the stock consists of the
    newest arrivals.  Going back from the newest, each accounts for its whole
    size or for what the later ones leave open.  The first snapshot's stock is an
    arrival, then every rise.  Ages count from the last stamp of the history.
    """
    last_stamp = history.agg(F.max(STAMP)).scalar()
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=("Variant_Price",)))
    moves = series.stock_movements(collapsed)
    arrived = F.when(F.col("prev_timestamp").isNull(), F.greatest("Variant_Qty", F.lit(0))).otherwise(F.col("units_added"))
    variant = Window.partitionBy(*KEY)
    newer = variant.orderBy(F.desc(STAMP)).rowsBetween(Window.unboundedPreceding, -1)
    open_units = F.max_by("Variant_Qty", STAMP).over(variant) - F.coalesce(F.sum("arrived").over(newer), F.lit(0))
    price = F.bround(last_non_null("Variant_Price", STAMP).over(variant), 2).cast(REPORT_PRICE)
    left = moves.withColumn("arrived", arrived).select(
        *KEY,
        F.col(STAMP).alias("arrived_at"),
        F.least("arrived", open_units).cast("long").alias("units_left"),
        F.date_diff(last_stamp, F.col(STAMP)).cast("int").alias("age_days"),
        price.alias("price"),
    )
    value = (F.col("units_left") * F.col("price")).cast(REPORT_MONEY)
    return left.where("units_left > 0").withColumn("stock_value", value).drop("price")


PERIOD_ATTRIBUTES = ("Product_Handle", "Product_Title_HE", "Product_Available", "Variant_Available")


def sales_by_period(history: DataFrame) -> DataFrame:
    """Units sold per variant on each observed weekday and in each observed month.

    One pass after the variant exchange: the latest attributes are a window
    over the variant's daily closes, and both period types come from one
    aggregation, so the history is scanned once and shuffled twice.  Attributes
    are the same in all rows of a variant and part of the grouping, so only sums
    are kept for each period and the rows aren't sorted for it.
    """
    return periods_of_series(series.by_variant(series.collapse_snapshot(history)))


def periods_of_series(collapsed: DataFrame) -> DataFrame:
    """``sales_by_period`` of a collapsed series that is already partitioned by variant."""
    sales = series.daily_sales(series.daily_close(collapsed))
    whole = Window.partitionBy(*KEY)
    for c in PERIOD_ATTRIBUTES:
        sales = sales.withColumn(c, last_non_null(c, "close_date").over(whole))
    periods = F.explode(
        F.array(
            F.struct(F.lit("Weekday").alias("Type"), F.col("Weekday").alias("Time_Dimension")),
            F.struct(F.lit("Month").alias("Type"), F.col("Month").alias("Time_Dimension")),
        )
    )
    totals = (
        sales.select(*KEY, *PERIOD_ATTRIBUTES, "qty_sold", periods.alias("p"))
        .groupBy(*KEY, *PERIOD_ATTRIBUTES, "p.Type", "p.Time_Dimension")
        .agg(F.sum("qty_sold").cast("long").alias("qty_sold_total"))
    )
    return totals.select(
        variant_key("Product_ID", "Variant_Title").alias("Product_Variant_ID"),
        "Product_ID",
        "Variant_Title",
        "Product_Handle",
        "Product_Title_HE",
        "Product_Available",
        "Variant_Available",
        "Time_Dimension",
        "qty_sold_total",
        "Type",
    )


def product_sales_rollup(report: DataFrame) -> DataFrame:
    """Inventory report summed over each product's variants.

    Variants that share physical stock are counted as given.
    """
    return report.groupBy("Product_ID").agg(
        F.max_by(
            "Product_Handle",
            F.when(F.col("Product_Handle").isNotNull(), F.col("Product_Variant_ID")),
        ).alias("Product_Handle"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("Total_Sales").cast("long").alias("Total_Sales"),
        F.sum("Total_Added").cast("long").alias("Total_Added"),
        F.sum("Variant_Qty").cast("long").alias("Variant_Qty"),
        F.sum("Revenue").cast(REPORT_MONEY).alias("Revenue"),
        F.sum("Inventory_Value").cast(REPORT_MONEY).alias("Inventory_Value"),
        F.sum("Refund_Liability").cast(REPORT_MONEY).alias("Refund_Liability"),
    )


def tag_sales(history: DataFrame) -> DataFrame:
    """Units sold and revenue per tag; each variant counts once in each of its tags.

    The latest tag list travels with the inventory totals (last non-null per
    stamp, then per variant), so tags and totals come from one pass; the
    per-tag aggregation combines partially before its shuffle, so a tag that
    nearly every variant carries costs no more than a rare one.
    """
    collapsed = series.by_variant(series.collapse_snapshot(history, extra=("Tags_List",)))
    moves = series.stock_movements(collapsed)
    report = valuation(variant_totals(moves, extra=("Tags_List",)), extra=("Tags_List",))
    return (
        report.where(F.col("Tags_List").isNotNull())
        .select(F.explode(F.array_distinct("Tags_List")).alias("tag"), "Total_Sales", "Revenue")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("Total_Sales").cast("long").alias("Total_Sales"),
            F.sum("Revenue").cast(REPORT_MONEY).alias("Revenue"),
        )
    )


def top_selling_variants(report: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` variants with most units sold, ties broken by id then title.

    ``orderBy().limit()`` plans as a distributed top-k: every partition keeps
    its best ``n`` rows and only those are merged.
    """
    order: list[Column] = [F.col("Total_Sales").desc(), F.col("Product_ID").asc(), F.col("Variant_Title").asc()]
    top = report.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Product_ID",
        "Variant_Title",
        "Product_Variant_ID",
        "Total_Sales",
        "Revenue",
    )


def revenue_at_sale_price(history: DataFrame) -> DataFrame:
    """Revenue valuing each sale at the price in force when it was observed.

    A stamp without a price uses the variant's latest earlier price; sales
    with no price at all are counted in ``unpriced_units``.
    """
    collapsed = series.by_variant(series.collapse_snapshot(history))
    moves = series.stock_movements(collapsed)
    w = series.variant_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price = F.last("Variant_Price", ignorenulls=True).over(w)
    valued = moves.withColumn("price_in_force", price)
    return valued.groupBy(*KEY).agg(
        F.sum("units_sold").cast("long").alias("Total_Sales"),
        F.sum(F.col("units_sold") * F.col("price_in_force")).cast("decimal(38,4)").alias("revenue"),
        F.sum(F.when(F.col("price_in_force").isNull(), F.col("units_sold")).otherwise(0))
        .cast("long")
        .alias("unpriced_units"),
    )


def daily_inventory_value(history: DataFrame) -> DataFrame:
    """Per day, stock value and back-order liability of the variants observed that day.

    Each amount sums the rows it covers; a day with no such row gives null.
    """
    daily = series.daily_close(series.by_variant(series.collapse_snapshot(history)))
    q, p = F.col("Variant_Qty"), F.col("Variant_Price")
    amount = (q * p).cast("decimal(38,4)")
    return daily.groupBy("close_date").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count(F.when(p.isNull(), F.lit(1))).alias("n_unpriced"),
        F.sum(F.when((q > 0) & p.isNotNull(), amount)).cast("decimal(38,4)").alias("stock_value"),
        F.sum(F.when((q < 0) & p.isNotNull(), amount)).cast("decimal(38,4)").alias("liability"),
    )


def days_of_cover(history: DataFrame, window_days: int = 28) -> DataFrame:
    """Days the latest stock lasts at the average daily sales of the last ``window_days`` dates.

    The window ends at the latest date of the whole history, found with a
    scalar subquery.
    """
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    sales = series.daily_sales(series.daily_close(collapsed, attributes=()))
    last_date = history.agg(F.max(F.to_date(STAMP))).scalar()
    start = F.date_sub(last_date, window_days - 1)
    in_window = F.col("close_date") >= start
    per_variant = sales.groupBy(*KEY).agg(
        F.max_by("Variant_Qty", "close_date").alias("Variant_Qty"),
        (F.sum(F.when(in_window, F.col("qty_sold")).otherwise(0)) / F.lit(float(window_days)))
        .cast("double")
        .alias("avg_daily_sold"),
        F.max(in_window).alias("_recent"),
    )
    q, r = F.col("Variant_Qty"), F.col("avg_daily_sold")
    return per_variant.where("_recent").select(
        *KEY,
        "Variant_Qty",
        "avg_daily_sold",
        F.when((q > 0) & (r > 0), q / r).cast("double").alias("days_of_cover"),
    )
