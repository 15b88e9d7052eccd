"""Corrected sales, losses while out of stock, the dashboard feed and the filled history."""

import datetime as dt
from decimal import Decimal

import pytest
from compare import spark_rows
from fixtures import history_row, series_history, ts

from shelfwatch.operators import backfill, corrected, reports
from shelfwatch.plans import history_reports
from shelfwatch.schemas import HISTORY_SCHEMA
from shelfwatch.sources import series_table, versions
from shelfwatch.sources.tables import read_history

# Red is listed twice per run, unreadable once, then renamed to Crimson.
ROWS = [
    (1, 1, "Red", "2025-06-01 09:00", 10, "2"), (2, 1, "Red", "2025-06-01 09:00", 10, "2"),
    (1, 1, "Red", "2025-06-02 09:00", None, "2"),
    (1, 1, "Red", "2025-06-03 09:00", 4, "2"), (2, 1, "Red", "2025-06-03 09:00", 4, "2"),
    (1, 1, "Crimson", "2025-06-05 09:00", 0, "3"),
    (1, 1, "Crimson", "2025-06-07 09:00", -1, "3"),
    (1, 1, "Crimson", "2025-06-08 09:00", 5, None),
    (1, 2, "Dark", "2025-06-08 09:00", None, "1"),
    (1, None, "Red", "2025-06-09 09:00", 3, "1"),
]


def test_one_series_across_repeats_gaps_and_renames(spark):
    found = {r.root_title: tuple(r) for r in corrected.corrected_sales(series_history(spark, ROWS)).collect()}
    assert found == {"Red": (1, "Red", "Crimson", 11, 6, 5, 21, 14), "Dark": (2, "Dark", "Dark", 0, 0, None, 0, 0)}


def test_losses_while_out_of_stock(spark):
    row = corrected.lost_sales(series_history(spark, ROWS)).collect()
    # 10 units in 4 days in stock, then 3 days out of stock with one back-order.
    assert [tuple(r) for r in row] == [(1, "Red", "Crimson", 4.0, 3.0, 2.5, 6.5, 19.5)]


def test_feed_holds_variants_and_every_day(spark):
    history = series_history(spark, ROWS)
    feed = {r.Product_ID: r for r in corrected.dashboard_feed(history, corrected.corrected_series(history)).collect()}
    red, dark = feed[1], feed[2]
    assert (red.in_catalog, red.Total_Sales, red.Total_Added, red.Variant_Qty, red.Revenue) == (False, 11, 6, 5, Decimal("33.00"))
    assert [tuple(v) for v in red.variants] == [("Crimson", 11, 6, 5, Decimal("3.00"), Decimal("33.00"))]
    days = [(0, 0), (None, None), (6, 0), (None, None), (4, 0), (None, None), (1, 0), (0, 6)]
    assert [tuple(d) for d in red.days] == [(dt.date(2025, 6, n), *d) for n, d in enumerate(days, 1)]
    assert dark.days == [] and dark.Variant_Qty is None and dark.Revenue == 0


@pytest.fixture(scope="module")
def fed(spark, sf001):
    return history_reports.dashboard_feed(spark, sf001).collect()


def test_days_of_the_feed_add_up_to_its_totals(spark, sf001, fed):
    assert len(fed) == read_history(spark, sf001).where("Variant_Title != ''").select("Product_ID").dropna().distinct().count()
    for product in fed:
        assert sum(d.units_sold or 0 for d in product.days) == product.Total_Sales == sum(v.Total_Sales for v in product.variants)
        dates = [d.move_date for d in product.days]
        assert all((b - a).days == 1 for a, b in zip(dates, dates[1:]))


def test_rows_loaded_twice_change_only_reported_columns(spark, sf001):
    history = read_history(spark, sf001)
    plain = ["Product_ID", "root_title", "Variant_Title", "Total_Sales", "Total_Added", "Variant_Qty"]
    once, twice = (corrected.corrected_sales(df).select(*plain) for df in (history, history.union(history)))
    assert spark_rows(once) == spark_rows(twice)


def test_tags_come_from_the_next_snapshot_that_has_them(spark):
    published = dt.datetime(2025, 7, 1, 22, 30, tzinfo=dt.timezone.utc)
    rows = [
        history_row(1, 1, "A", "2024-01-01 09:00", 1, "1", Published_At=published),
        history_row(2, 1, "A", "2024-01-02 09:00", 1, "1", Tags="b, c ", Tags_List=None),
        history_row(1, 1, "A", "2024-01-02 09:00", 1, "1"),
        history_row(3, 1, "A", "2024-01-02 09:00", 1, "1", Tags="late", Tags_List=["kept"]),
        history_row(1, 2, "A", "2024-01-01 09:00", 1, "1"), history_row(1, 2, "A", "2024-01-03 09:00", 1, "1", Tags=""),
        history_row(1, None, "A", "2024-01-01 09:00", 1, "1"),
    ]
    filled = backfill.backfilled_history(spark.createDataFrame(rows, HISTORY_SCHEMA))
    found = {(r.Product_ID, r.Snapshot_Timestamp.day, r.row_seq): (r.Tags, r.Tags_List) for r in filled.collect()}
    assert found == {
        (1, 1, 1): ("b, c ", ["b", "c"]), (1, 2, 2): ("b, c ", ["b", "c"]), (1, 2, 1): (None, []),
        (1, 2, 3): ("late", ["kept"]), (2, 1, 1): ("", [""]), (2, 3, 1): ("", [""]), (None, 1, 1): (None, []),
    }
    first = filled.where("Published_At is not null").first()
    assert (first.Published_Date, first.Published_Time) == (dt.date(2025, 7, 2), "01:30:00")
    assert spark_rows(backfill.backfilled_history(filled)) == spark_rows(filled)


def test_newest_complete_version_counts(spark, scratch):
    assert versions.newest_version(spark, scratch) is None
    versions.write_version(spark.range(1), scratch)
    versions.write_version(spark.range(2), scratch)
    assert spark.read.parquet(versions.newest_version(spark, scratch)).count() == 2


def test_reports_of_the_stored_series_shuffle_nothing(spark, sf001, scratch):
    history = read_history(spark, sf001)
    series_table.open_series_table(spark, "series_in_two_batches", f"{scratch}/series", 6)
    for batch in ("<", ">="):
        table = series_table.append_snapshots(history.where(f"Snapshot_Timestamp {batch} timestamp_ntz'2025-01-01'"), "series_in_two_batches", 6)
    for stored, whole in ((reports.inventory_of_series, reports.inventory_changes), (reports.periods_of_series, reports.sales_by_period)):
        assert "Exchange" not in stored(table)._jdf.queryExecution().executedPlan().toString()
        assert spark_rows(stored(table)) == spark_rows(whole(history))
