"""Ageing of stock, repair of the history, and crawled variants beside their history."""

import datetime as dt
import os
from decimal import Decimal

from compare import norm, spark_rows
from fixtures import history_row, series_history, ts

from shelfwatch.operators import extract as ex
from shelfwatch.operators import quality, reports
from shelfwatch.plans import crawl, history_reports
from shelfwatch.schemas import HISTORY_SCHEMA
from shelfwatch.sources.tables import read_crawl_pages, read_history


def test_stock_consists_of_the_newest_arrivals(spark):
    rows = [
        (1, 1, "Red", "2025-06-01 09:00", 10, "2.00"),
        (1, 1, "Red", "2025-06-03 09:00", 4, "2.00"),
        (1, 1, "Red", "2025-06-05 21:00", 9, "2.505"),
        (1, 1, "Red", "2025-06-07 09:00", 8, None),
        (1, 1, "Red", "2025-06-08 09:00", 11, None),
        (2, 1, "Back", "2025-06-01 09:00", -5, None),
        (2, 1, "Back", "2025-06-02 09:00", 3, None),
        (3, 1, "Out", "2025-06-01 09:00", 3, "1"),
        (3, 1, "Out", "2025-06-02 09:00", 0, "1"),
        (4, None, "Out", "2025-06-10 23:00", 3, "1"),
    ]
    found = {(r.Variant_Title, r.arrived_at): tuple(r)[3:] for r in reports.stock_ageing(series_history(spark, rows)).collect()}
    assert found == {
        ("Red", ts("2025-06-08 09:00")): (3, 2, Decimal("7.50")),
        ("Red", ts("2025-06-05 21:00")): (5, 5, Decimal("12.50")),
        ("Red", ts("2025-06-01 09:00")): (3, 9, Decimal("7.50")),
        ("Back", ts("2025-06-02 09:00")): (3, 8, None),
    }


def test_aged_units_add_up_to_the_latest_stock(spark, sf001):
    aged = history_reports.stock_ageing(spark, sf001)
    sums = aged.groupBy("Product_ID", "Variant_Title").agg({"units_left": "sum", "stock_value": "sum"})
    report = history_reports.inventory_changes(spark, sf001).where("Variant_Qty > 0")
    want = report.select("Product_ID", "Variant_Title", "Variant_Qty", "Inventory_Value")
    columns = ["Product_ID", "Variant_Title", "sum(units_left)", "sum(stock_value)"]
    assert spark_rows(sums.select(*columns).toDF(*want.columns)) == spark_rows(want)


def test_product_movements_add_up_to_the_rollup(spark, sf001):
    days = history_reports.stock_movements_by_product(spark, sf001)
    sums = days.groupBy("Product_ID").agg({"units_sold": "sum", "units_added": "sum"}).select("Product_ID", "sum(units_sold)", "sum(units_added)")
    rollup = history_reports.product_sales_rollup(spark, sf001).select("Product_ID", "Total_Sales", "Total_Added")
    assert spark_rows(sums.toDF(*rollup.columns)) == spark_rows(rollup)


def test_price_periods(spark, sf001):
    prices = [("01", 9, None), ("02", 8, "5"), ("03", 6, None), ("04", 3, "4"), ("04", 3, "4"), ("06", 2, "5"), ("07", 2, None)]
    rows = [(n, 1, "Red", f"2025-06-{day} 09:00", qty, price) for n, (day, qty, price) in enumerate(prices)]
    rows += [(1, 1, "Once", "2025-06-01 09:00", 5, "1"), (1, 1, "Free", "2025-06-01 09:00", 5, None)]
    found = {(r.Variant_Title, str(r.price_from)[8:10]): tuple(r)[3:] for r in reports.price_period_sales(series_history(spark, rows)).collect()}
    assert found == {
        ("Red", "02"): (ts("2025-06-04 09:00"), Decimal(5), 3, 1.5),
        ("Red", "04"): (ts("2025-06-06 09:00"), Decimal(4), 0, 0.0),
        ("Red", "06"): (ts("2025-06-07 09:00"), Decimal(5), 4, 4.0),
        ("Once", "01"): (ts("2025-06-01 09:00"), Decimal(1), 0, None),
    }
    periods = history_reports.price_period_sales(spark, sf001).selectExpr("Product_ID", "Variant_Title", "units_sold * Variant_Price as paid")
    revenue = {(r[0], r[1]): r[2] for r in periods.groupBy("Product_ID", "Variant_Title").agg({"paid": "sum"}).collect()}
    for row in history_reports.revenue_at_sale_price(spark, sf001).collect():
        assert abs(revenue.get((row.Product_ID, row.Variant_Title), 0) - (row.revenue or 0)) <= Decimal("0.01")


def test_repair_lists_distorted_variants_and_changes_nothing_twice(spark, sf001, scratch):
    history = read_history(spark, sf001)
    found = history_reports.history_repair(spark, sf001, f"{scratch}/repaired")
    repaired = spark.read.schema(HISTORY_SCHEMA).parquet(f"{scratch}/repaired")
    single = history.dropDuplicates(["Snapshot_Timestamp", "row_seq"])
    assert spark_rows(repaired) == spark_rows(single) and single.count() < history.count()

    def measures(df):
        return {(r.Product_ID, r.Variant_Title): (r.Total_Sales, r.Total_Added, r.Variant_Qty) for r in reports.inventory_changes(df).collect()}

    old, new = measures(history), measures(single)
    want = {key: (old[key], new[key]) for key in old if old[key] != new[key]}
    got = {
        (r.Product_ID, r.Variant_Title): ((r.old_sales, r.old_added, r.old_qty), (r.new_sales, r.new_added, r.new_qty))
        for r in found.collect()
    }
    assert got == want and want
    again = quality.repaired_history(repaired)
    assert spark_rows(again.drop("copies")) == spark_rows(repaired.select(*again.drop("copies").columns))
    assert quality.distorted_variants(again).isEmpty()


def test_quality_report_counts_empty_titles_as_null_keys(spark):
    rows = [(n, 1, title, "2025-06-01 09:00", 1, "1") for n, title in enumerate(["", "", None, "A", "A", "A "])]
    report = quality.snapshot_quality_report(series_history(spark, rows)).first()
    assert tuple(report)[1:] == (6, 3, 0, 2, 1, 0)


def test_changes_since_history_equal_a_lookup_row_by_row(spark, sf001):
    lines = ex.typed_product_rows(read_crawl_pages(spark, sf001)).collect()
    by_variant = {}
    for row in read_history(spark, sf001).collect():
        by_variant.setdefault((row.Product_ID, row.Variant_Title), []).append(row)
    want, seen = set(), set()
    for new in sorted(lines, key=lambda r: (r.run_at, r.url, r.block_seq, r.variant_seq)):
        key = (new.run_at, new.Product_ID, new.Variant_Title)
        if new.Product_ID is None or not new.Variant_Title or new.Variant_Available is None or key in seen:
            continue
        seen.add(key)
        earlier = [r for r in by_variant.get(key[1:], []) if r.Snapshot_Timestamp < new.run_at]
        if earlier:
            old = max(earlier, key=lambda r: (r.Snapshot_Timestamp, r.row_seq))
            pairs = [(old[c], new[c]) for c in ("Variant_Qty", "Variant_Price", "Variant_Available")]
            if any(a != b for a, b in pairs):
                want.add(tuple(norm(v) for v in (*key, old.Snapshot_Timestamp, *(v for pair in pairs for v in pair))))
    found = [tuple(norm(v) for v in row) for row in crawl.crawl_run_snapshot_diff(spark, sf001).collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def test_earlier_row_is_taken_before_each_run(spark):
    history = spark.createDataFrame(
        [history_row(n, 1, "A", stamp, qty, "1", Variant_Available=True)
         for n, stamp, qty in ((1, "2025-06-01 09:00", 1), (2, "2025-06-01 09:00", 2), (1, "2025-06-02 09:00", 5), (1, "2025-06-03 09:00", None))],
        HISTORY_SCHEMA,
    )
    from shelfwatch.operators.lookup import changed_since_history

    runs = [ts(f"2025-06-{day:02d} 09:00") for day in (1, 2, 3, 4)]
    crawled = spark.createDataFrame(
        [(run, "u", 1, 1, 1, "A", 5, Decimal(1), True) for run in runs],
        "run_at timestamp_ntz, url string, block_seq int, variant_seq int, Product_ID long, Variant_Title string, "
        "Variant_Qty long, Variant_Price decimal(18,4), Variant_Available boolean",
    )
    found = changed_since_history(crawled, crawled, history).orderBy("run_at").collect()
    assert [(r.run_at, r.old_qty) for r in found] == [(runs[1], 2), (runs[3], None)]
