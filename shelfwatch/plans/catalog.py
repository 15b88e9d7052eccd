"""Every job by name, for the command line and for tools that list them."""

from __future__ import annotations

from shelfwatch.plans import crawl, history_build, history_reports, refresh
from shelfwatch.streaming import jobs as stream_jobs

CRAWL_JOBS = {
    "next_page_link": crawl.next_page_link,
    "pagination_chain": crawl.pagination_chain,
    "product_cards": crawl.product_cards,
    "product_blocks": crawl.product_blocks,
    "product_attributes": crawl.product_attributes,
    "variant_rows": crawl.variant_rows,
    "crawl_fetch_summary": crawl.crawl_fetch_summary,
    "unlinked_product_pages": crawl.unlinked_product_pages,
    "catalog_page_changes": crawl.catalog_page_changes,
    "failed_links": crawl.failed_links,
    "catalog_snapshot": crawl.catalog_snapshot,
    "missing_products": crawl.missing_products,
    "crawl_run_snapshot_diff": crawl.crawl_run_snapshot_diff,
    "crawl_to_reports": refresh.crawl_to_reports,
}

LANDING_JOBS = {
    "snapshot_discovery": history_build.snapshot_discovery,
    "build_history": history_build.build_history,
    "malformed_records": history_build.malformed_records,
    "schema_layouts": history_build.schema_layouts,
    "history_incremental_append": history_build.history_incremental_append,
    "inventory_report_refresh": history_build.inventory_report_refresh,
    "attribute_dimension_merge": history_build.attribute_dimension_merge,
}

HISTORY_JOBS = {
    name: getattr(history_reports, name)
    for name in (
        "collapse_snapshot", "stock_movements", "daily_close", "daily_sales", "weekday_sales", "month_sales",
        "monthly_sales", "latest_quantity", "latest_attributes", "inventory_changes", "sales_by_period",
        "current_catalog", "variant_attribute_history", "snapshot_quality_report", "duplicate_listings",
        "stock_exceptions", "missed_runs", "price_range_mismatch", "id_handle_conflicts", "variant_rename_links",
        "approx_distinct_variants_daily", "approx_price_quantiles", "approx_top_products", "demand_forecast",
        "restock_prediction", "stock_anomaly_detection", "product_sales_rollup", "tag_sales",
        "top_selling_variants", "restock_events", "stockout_periods", "price_change_log",
        "revenue_at_sale_price", "daily_inventory_value", "catalog_changes", "variant_lifecycle", "days_of_cover",
        "shared_stock_groups", "stock_ageing", "history_repair", "stock_movements_by_product",
        "price_period_sales", "corrected_sales", "lost_sales", "dashboard_feed", "history_backfill",
        "stored_series_report",
    )
}

STREAM_JOBS = {
    "snapshot_file_stream_ingest": stream_jobs.snapshot_file_stream_ingest,
    "inventory_changes_stream": stream_jobs.inventory_changes_stream,
    "daily_sales_stream": stream_jobs.daily_sales_stream,
    "stockout_alerts_stream": stream_jobs.stockout_alerts_stream,
    "crawl_pages_stream_extract": stream_jobs.crawl_pages_stream_extract,
}

JOBS = {**CRAWL_JOBS, **LANDING_JOBS, **HISTORY_JOBS, **STREAM_JOBS}
