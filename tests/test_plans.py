"""Physical plan shape: no Python per row, one scan, few shuffles, pruned reads."""

import pytest

from shelfwatch.operators import series
from shelfwatch.plans import crawl, history_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(text: str, needle: str) -> int:
    return text.count(needle)


HISTORY_JOBS = [
    "collapse_snapshot", "stock_movements", "daily_close", "daily_sales", "weekday_sales", "month_sales",
    "monthly_sales", "latest_quantity", "latest_attributes", "inventory_changes", "sales_by_period",
    "product_sales_rollup", "tag_sales", "top_selling_variants", "revenue_at_sale_price",
    "daily_inventory_value", "current_catalog", "catalog_changes", "price_change_log", "restock_events",
    "stockout_periods", "variant_attribute_history", "variant_lifecycle", "stock_exceptions", "missed_runs",
    "snapshot_quality_report", "duplicate_listings", "id_handle_conflicts", "price_range_mismatch",
    "days_of_cover", "approx_distinct_variants_daily", "approx_price_quantiles", "stock_ageing",
]


@pytest.mark.parametrize("name", HISTORY_JOBS)
def test_no_python_in_history_plans(spark, sf001, name):
    text = plan_text(getattr(history_reports, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, node
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["next_page_link", "product_blocks", "product_attributes", "variant_rows", "crawl_fetch_summary"])
def test_no_python_in_page_plans(spark, sf001, name):
    text = plan_text(getattr(crawl, name)(spark, sf001))
    assert "EvalPython" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("name", ["inventory_changes", "sales_by_period"])
def test_core_reports_scan_once_and_shuffle_twice(spark, sf001, name):
    text = plan_text(getattr(history_reports, name)(spark, sf001))
    assert count(text, "FileScan parquet") == 1
    assert count(text, "Exchange hashpartitioning") == 2


@pytest.mark.parametrize("name", ["collapse_snapshot", "daily_close", "inventory_changes", "latest_attributes", "duplicate_listings"])
def test_scan_tasks_hold_no_rows_in_memory(spark, sf001, name):
    """Between the scan of the listings and the first shuffle nothing is sorted or aggregated."""
    text = plan_text(getattr(history_reports, name)(spark, sf001))
    scan_stage = text[text.rindex("Exchange") :]
    assert "FileScan parquet" in scan_stage
    assert "Sort" not in scan_stage and "Aggregate" not in scan_stage


@pytest.mark.parametrize("name", ["daily_close", "sales_by_period", "variant_attribute_history", "variant_lifecycle"])
def test_series_partitions_are_not_merged(spark, sf001, name):
    text = plan_text(getattr(history_reports, name)(spark, sf001))
    assert count(text, "REPARTITION_BY_NUM") == 2 and "REPARTITION_BY_COL" not in text


def test_periods_are_summed_without_sorting(spark, sf001):
    top = plan_text(history_reports.sales_by_period(spark, sf001)).split("Generate")[0]
    assert "HashAggregate" in top and "Sort" not in top


def test_attribute_intervals_need_no_second_aggregation(spark, sf001):
    top = plan_text(history_reports.variant_attribute_history(spark, sf001)).split("Exchange")[0]
    assert "Window" in top and "Aggregate" not in top and count(top, "Sort ") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan_text(history_reports.inventory_changes(spark, sf001))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln][0]
    assert "Tags_List" not in scan and "Published_At" not in scan and "Product_Page" not in scan
    assert "PushedFilters: [IsNotNull(Product_ID), IsNotNull(Variant_Title)" in scan


def test_current_catalog_uses_a_subquery_free_semi_join(spark, sf001):
    text = plan_text(history_reports.current_catalog(spark, sf001))
    assert "LeftSemi" in text


@pytest.mark.parametrize("name", ["product_cards", "failed_links", "unlinked_product_pages", "catalog_page_changes", "crawl_run_snapshot_diff"])
def test_page_text_crosses_no_shuffle(spark, sf001, name):
    execution = getattr(crawl, name)(spark, sf001)._jdf.queryExecution()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    parts = [part.strip() for part in execution.explainString(mode).split("\n\n")]
    exchanges = [part for part in parts if part.startswith("(") and "Exchange" in part.splitlines()[0]]
    assert exchanges and not any("html#" in part for part in exchanges)


def test_series_partitions_grow_with_the_stored_history(spark, scratch, monkeypatch):
    rows = spark.range(20_000).selectExpr(
        "id % 500 AS Product_ID", "'a' AS Variant_Title", "id AS row_seq", "id % 7 AS Variant_Qty",
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(CAST(id DIV 500 AS INT)) AS Snapshot_Timestamp",
    )
    rows.coalesce(1).write.parquet(f"{scratch}/history")
    history = spark.read.parquet(f"{scratch}/history")
    assert series.partition_count(history) == series.partition_count(rows.localCheckpoint()) == 8
    monkeypatch.setattr(series, "PARTITION_BYTES", 2_000)
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    assert collapsed.rdd.getNumPartitions() == series.partition_count(history) > 16
    assert collapsed.count() == 20_000


def test_a_large_history_is_dealt_out_without_gathering_whole_scan_tasks(spark, sf0001, monkeypatch):
    history = history_reports.read_history(spark, sf0001)
    monkeypatch.setattr(series, "PARTITION_BYTES", 1)
    assert series.partition_count(history) == series.DIRECT_PARTITIONS
    monkeypatch.setattr(series, "LARGE_PARTITION_BYTES", 10)
    assert series.partition_count(history) > series.DIRECT_PARTITIONS
