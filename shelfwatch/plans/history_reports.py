"""Jobs over the stacked stock history.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import approx, backfill, corrected, intervals, learning, quality, reports, series
from shelfwatch.schemas import KEY, STAMP
from shelfwatch.session import scratch_path, stored
from shelfwatch.sources import series_table, versions
from shelfwatch.sources.tables import read_history


def collapse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per variant and snapshot, repeated listings merged."""
    return series.collapse_snapshot(read_history(spark, data_dir)).select(
        *KEY,
        STAMP,
        "Variant_Qty",
        "Variant_Price",
        "Product_Handle",
        "Product_Title_HE",
        "Product_Available",
        "Variant_Available",
        "n_rows",
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of stock changes between a variant's consecutive snapshots."""
    collapsed = series.by_variant(series.collapse_snapshot(read_history(spark, data_dir)))
    return series.stock_movements(collapsed).select(
        *KEY, STAMP, "prev_timestamp", "Variant_Qty", "qty_change", "units_sold", "units_added"
    )


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock, price and flags per variant and day."""
    collapsed = series.by_variant(series.collapse_snapshot(read_history(spark, data_dir)))
    return series.daily_close(collapsed).select(
        *KEY,
        "close_date",
        STAMP,
        "Variant_Qty",
        "Variant_Price",
        "Product_Handle",
        "Product_Title_HE",
        "Product_Available",
        "Variant_Available",
    )


def _daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    collapsed = series.by_variant(series.collapse_snapshot(read_history(spark, data_dir)))
    return series.daily_sales(series.daily_close(collapsed))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per variant and observed day from daily closing stock."""
    return _daily_sales(spark, data_dir).select(
        *KEY, "close_date", "Variant_Qty", "qty_change", "qty_sold", "Weekday", "Month"
    )


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per variant and weekday name."""
    return series.weekday_sales(_daily_sales(spark, data_dir))


def month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per variant and month name, pooled across years."""
    return series.month_sales(_daily_sales(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per variant and calendar month."""
    return series.monthly_sales(_daily_sales(spark, data_dir))


def latest_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of every variant at its latest snapshot."""
    return series.latest_quantity(series.collapse_snapshot(read_history(spark, data_dir)))


def latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known handle, title and flags per variant, from daily closes."""
    collapsed = series.by_variant(series.collapse_snapshot(read_history(spark, data_dir)))
    return series.latest_attributes(series.daily_close(collapsed))


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and restocked, latest stock and price, revenue and stock value per variant."""
    return reports.inventory_changes(read_history(spark, data_dir))


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per variant by weekday name and by month name."""
    return reports.sales_by_period(read_history(spark, data_dir))


def product_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory report summed per product."""
    return reports.product_sales_rollup(reports.inventory_changes(read_history(spark, data_dir)))


def tag_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and revenue per catalog tag."""
    return reports.tag_sales(read_history(spark, data_dir))


def top_selling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-selling variants, ranked."""
    return reports.top_selling_variants(reports.inventory_changes(read_history(spark, data_dir)))


def revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per variant at the price in force at each sale."""
    return reports.revenue_at_sale_price(read_history(spark, data_dir))


def daily_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, value of stock on hand and back-order liability."""
    return reports.daily_inventory_value(read_history(spark, data_dir)).select(
        "close_date", "n_variants", "n_unpriced", "stock_value", "liability"
    )


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the most recent run in the history, unchanged."""
    history = read_history(spark, data_dir)
    latest = history.agg(F.max(STAMP).alias("latest_stamp"))
    return history.join(latest, history[STAMP] == latest["latest_stamp"], "left_semi")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants that appear or vanish between consecutive runs."""
    return intervals.catalog_changes(read_history(spark, data_dir))


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of a variant with old and new price."""
    return intervals.price_change_log(read_history(spark, data_dir))


def restock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rise in a variant's stock between consecutive snapshots."""
    collapsed = series.by_variant(series.collapse_snapshot(read_history(spark, data_dir)))
    return intervals.restock_events(series.stock_movements(collapsed))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a variant was out of stock."""
    return intervals.stockout_periods(read_history(spark, data_dir))


def variant_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals during which a variant's price, titles and flags stayed the same."""
    return intervals.variant_attribute_history(read_history(spark, data_dir))


def variant_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting of each variant and whether it is still listed."""
    return intervals.variant_lifecycle(read_history(spark, data_dir))


def stock_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants whose latest state shows negative stock or availability without stock."""
    return intervals.stock_exceptions(read_history(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than a day between consecutive runs."""
    return intervals.missed_runs(read_history(spark, data_dir))


def variant_rename_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variant title linked to the first title of its rename chain."""
    return intervals.variant_rename_links(read_history(spark, data_dir))


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: row counts, null keys, unreadable quantities, repeats and copies."""
    return quality.snapshot_quality_report(read_history(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed more than once in the same run."""
    return quality.duplicate_listings(read_history(spark, data_dir))


def id_handle_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several handles and handles with several ids."""
    return quality.id_handle_conflicts(read_history(spark, data_dir))


def price_range_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows priced outside their product's stated price range."""
    return quality.price_range_mismatch(read_history(spark, data_dir))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each variant's latest stock lasts at its recent sales rate."""
    return reports.days_of_cover(read_history(spark, data_dir))


def approx_distinct_variants_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct variants and products per day."""
    return approx.approx_distinct_variants_daily(read_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per run."""
    return approx.approx_price_quantiles(read_history(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least one percent of all units sold."""
    return approx.top_products(read_history(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day for the fourteen days after the history ends, per active variant."""
    return learning.demand_forecast(read_history(spark, data_dir))


def restock_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a restock within seven days after the history ends, per active variant."""
    predictions, _ = learning.restock_prediction(read_history(spark, data_dir))
    return predictions


def stock_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock changes that look like feed errors: large jumps undone at the next snapshot."""
    return learning.stock_anomalies(read_history(spark, data_dir)).where("is_anomaly")


def shared_stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products whose variant quantities match at every run."""
    return quality.shared_stock_groups(read_history(spark, data_dir))


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the remaining units of each variant arrived, and their value."""
    return reports.stock_ageing(read_history(spark, data_dir))


def history_repair(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the history without rows loaded twice; return the variants that they had distorted.

    The repaired history goes to ``out``, or without it to a fresh folder below
    the checkpoint folder.  Its column ``copies`` says how often a row had been loaded.
    """
    path = out or scratch_path(spark, "repaired-history")
    quality.repaired_history(read_history(spark, data_dir)).write.mode("overwrite").parquet(path)
    return quality.distorted_variants(spark.read.parquet(path))


def stock_movements_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and restocked per product and day."""
    collapsed = series.by_variant(series.collapse_snapshot(read_history(spark, data_dir), attributes=()))
    return reports.movements_by_product(series.stock_movements(collapsed))


def price_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold during each period of unchanged price."""
    return reports.price_period_sales(read_history(spark, data_dir))


def corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and restocked per variant, renames followed and loading errors left out."""
    return corrected.corrected_sales(read_history(spark, data_dir))


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue probably lost while variants were out of stock."""
    return corrected.lost_sales(read_history(spark, data_dir))


def dashboard_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish one JSON record per product for the sales dashboard, and return the records.

    They become the newest version below ``out``, or without it below a fresh
    folder in the checkpoint folder.
    """
    history = read_history(spark, data_dir)
    feed = corrected.dashboard_feed(history, stored(corrected.corrected_series(history), "corrected-series"))
    path = versions.write_version(feed, out or scratch_path(spark, "dashboard-feed"), "json")
    return spark.read.schema(feed.schema).json(path)


def history_backfill(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the history with the columns filled that older snapshots lacked, and return it.

    It becomes the newest version below ``out``, or without it below a fresh
    folder in the checkpoint folder.
    """
    filled = backfill.backfilled_history(read_history(spark, data_dir))
    path = versions.write_version(filled, out or scratch_path(spark, "filled-history"))
    return spark.read.schema(filled.schema).parquet(path)


def stored_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory report, read from a series table that is bucketed by variant."""
    path, history = scratch_path(spark, "variant_series"), read_history(spark, data_dir)
    name, buckets = path.rsplit("/", 1)[1].replace("-", "_"), series.partition_count(history)
    series_table.open_series_table(spark, name, path, buckets)
    return reports.inventory_of_series(series_table.append_snapshots(history, name, buckets))
