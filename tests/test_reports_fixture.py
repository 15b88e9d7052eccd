"""Inventory and period reports on a hand-built history."""

from decimal import Decimal

from fixtures import series_history

from shelfwatch.operators import reports


def by_key(rows, key="Product_Variant_ID"):
    return {r[key]: r for r in rows}


def test_inventory_report(spark):
    got = by_key(reports.inventory_changes(series_history(spark)).collect())
    assert set(got) == {"10000001_Red", "10000001_Blue", "10000002_Solo", "10000003_Gap", "10000004_NoPrice"}
    expected = {
        "10000001_Red": (12, 9, Decimal("25.00"), 7, Decimal("300.00"), Decimal("175.00"), Decimal("0.00")),
        "10000001_Blue": (5, 0, Decimal("11.00"), -1, Decimal("55.00"), Decimal("0.00"), Decimal("-11.00")),
        "10000002_Solo": (0, 0, Decimal("4.50"), 6, Decimal("0.00"), Decimal("27.00"), Decimal("0.00")),
        "10000003_Gap": (5, 5, Decimal("2.00"), 5, Decimal("10.00"), Decimal("10.00"), Decimal("0.00")),
        "10000004_NoPrice": (5, 0, None, 4, None, None, Decimal("0.00")),
    }
    for key, want in expected.items():
        r = got[key]
        assert (
            r.Total_Sales, r.Total_Added, r.Variant_Price, r.Variant_Qty,
            r.Revenue, r.Inventory_Value, r.Refund_Liability,
        ) == want, key


def test_period_report(spark):
    rows = reports.sales_by_period(series_history(spark)).collect()
    got = {(r.Product_Variant_ID, r.Type, r.Time_Dimension): r.qty_sold_total for r in rows}
    expected = {
        ("10000001_Red", "Weekday", "Saturday"): 0,
        ("10000001_Red", "Weekday", "Sunday"): 0,
        ("10000001_Red", "Weekday", "Tuesday"): 5,
        ("10000001_Red", "Month", "June"): 0,
        ("10000001_Red", "Month", "July"): 5,
        ("10000001_Blue", "Weekday", "Saturday"): 0,
        ("10000001_Blue", "Weekday", "Sunday"): 5,
        ("10000001_Blue", "Month", "June"): 5,
        ("10000002_Solo", "Weekday", "Monday"): 0,
        ("10000002_Solo", "Month", "June"): 0,
        ("10000003_Gap", "Weekday", "Saturday"): 0,
        ("10000003_Gap", "Weekday", "Sunday"): 5,
        ("10000003_Gap", "Weekday", "Monday"): 0,
        ("10000003_Gap", "Month", "June"): 5,
        ("10000004_NoPrice", "Weekday", "Saturday"): 0,
        ("10000004_NoPrice", "Weekday", "Sunday"): 5,
        ("10000004_NoPrice", "Month", "June"): 5,
    }
    assert got == expected
    assert len(rows) == 17


def test_inventory_properties(spark):
    """last - first quantity = added - sold; value + liability = quantity x price."""
    from pyspark.sql import functions as F

    from shelfwatch.operators import series

    hist = series_history(spark)
    collapsed = series.collapse_snapshot(hist)
    ends = collapsed.groupBy("Product_ID", "Variant_Title").agg(
        (F.max_by("Variant_Qty", "Snapshot_Timestamp") - F.min_by("Variant_Qty", "Snapshot_Timestamp")).alias("net")
    )
    report = reports.inventory_changes(hist)
    for r in report.join(ends, ["Product_ID", "Variant_Title"]).collect():
        assert r.net == r.Total_Added - r.Total_Sales
        if r.Variant_Price is not None:
            assert r.Inventory_Value + r.Refund_Liability == r.Variant_Qty * r.Variant_Price


def test_repartitioning_keeps_results(spark):
    hist = series_history(spark)
    a = sorted(map(tuple, reports.inventory_changes(hist).collect()))
    b = sorted(map(tuple, reports.inventory_changes(hist.repartition(5, "row_seq")).collect()))
    assert a == b


def test_shared_stock_groups(spark):
    from fixtures import history_row

    from shelfwatch.operators import quality
    from shelfwatch.schemas import HISTORY_SCHEMA

    rows, seq = [], 0
    for run in range(12):
        stamp = f"2025-06-{run + 1:02d} 09:00"
        qty = 50 - 3 * run
        for pid, titles in ((20000001, ("S", "M")), (20000002, ("Small", "Medium"))):
            for j, t in enumerate(titles):
                seq += 1
                rows.append(history_row(seq, pid, t, stamp, qty + j, "10.00"))
        seq += 1
        rows.append(history_row(seq, 20000003, "One", stamp, qty + (run % 2), "10.00"))
        for pid in (20000004, 20000005):
            seq += 1
            rows.append(history_row(seq, pid, "Flat", stamp, 0, "10.00"))
    got = quality.shared_stock_groups(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    assert sorted((r.Product_ID, r.n_products, r.n_runs) for r in got) == [(20000001, 2, 12), (20000002, 2, 12)]
    assert len({r.signature for r in got}) == 1
