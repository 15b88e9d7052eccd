"""Hand-worked results of the history jobs on small hand-built histories."""

from decimal import Decimal

import pytest
from fixtures import SERIES_ROWS, history_row, series_history, ts

from shelfwatch.operators import intervals, quality, reports, series
from shelfwatch.schemas import HISTORY_SCHEMA
from shelfwatch.sources.tables import read_history

ONE, TWO, THREE, FOUR = 10000001, 10000002, 10000003, 10000004
#: The eight runs of the hand-built series, by number from 1.
RUNS = [None, *map(ts, (
    "2024-06-29 09:00", "2024-06-30 09:00", "2025-06-28 09:00", "2025-06-28 21:00",
    "2025-06-29 09:00", "2025-06-29 21:00", "2025-06-30 09:00", "2025-07-01 09:00",
))]


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def history(spark, *lines):
    return spark.createDataFrame([history_row(i, *line[:5], **line[5]) for i, line in enumerate(lines, 1)], HISTORY_SCHEMA)


def test_restocks_and_stockouts(spark):
    hist = series_history(spark)
    moves = series.stock_movements(series.by_variant(series.collapse_snapshot(hist)))
    assert rows(intervals.restock_events(moves)) == {
        (ONE, "Red", RUNS[6], RUNS[5], 3, 12, 9),
        (THREE, "Gap", RUNS[7], RUNS[5], 0, 5, 5),
    }
    periods = intervals.stockout_periods(hist).select(
        "Product_ID", "Variant_Title", "out_from", "back_at", "n_snapshots", "min_qty"
    )
    assert rows(periods) == {(ONE, "Blue", RUNS[5], None, 1, -1), (THREE, "Gap", RUNS[5], RUNS[7], 1, 0)}


def test_price_changes_skip_snapshots_without_a_price(spark):
    assert rows(intervals.price_change_log(series_history(spark))) == {(ONE, "Red", RUNS[6], Decimal(20), Decimal(25))}


def test_sales_are_valued_at_the_price_of_their_time(spark):
    assert rows(reports.revenue_at_sale_price(series_history(spark))) == {
        (ONE, "Red", 12, Decimal(2 * 20 + 5 * 20 + 5 * 25), 0),
        (ONE, "Blue", 5, Decimal(55), 0),
        (TWO, "Solo", 0, Decimal(0), 0),
        (THREE, "Gap", 5, Decimal(10), 0),
        (FOUR, "NoPrice", 5, None, 5),
    }


def test_daily_stock_value(spark):
    found = {str(r[0]): tuple(r)[1:] for r in reports.daily_inventory_value(series_history(spark)).collect()}
    assert found == {
        "2024-06-29": (1, 1, None, None),
        "2024-06-30": (1, 1, None, None),
        "2025-06-28": (3, 0, Decimal(8 * 20 + 4 * 11 + 5 * 2), None),
        "2025-06-29": (4, 2, Decimal(12 * 25), None),
        "2025-06-30": (2, 0, Decimal(6 * Decimal("4.5") + 5 * 2), None),
        "2025-07-01": (1, 1, None, None),
    }


def test_variants_enter_and_leave_the_catalog(spark):
    added = {(3, ONE, "Red"), (8, ONE, "Red"), (3, ONE, "Blue"), (5, ONE, "Blue"), (7, TWO, "Solo"),
             (3, THREE, "Gap"), (5, THREE, "Gap"), (7, THREE, "Gap"), (5, FOUR, "NoPrice")}
    removed = {(7, ONE, "Red"), (4, ONE, "Blue"), (6, ONE, "Blue"), (8, TWO, "Solo"),
               (4, THREE, "Gap"), (6, THREE, "Gap"), (8, THREE, "Gap"), (3, FOUR, "NoPrice"), (6, FOUR, "NoPrice")}
    expected = {(RUNS[n], *key, kind) for kind, found in (("added", added), ("removed", removed)) for n, *key in found}
    assert rows(intervals.catalog_changes(series_history(spark))) == expected


def test_lifecycle_and_missed_runs(spark):
    hist = series_history(spark)
    assert rows(intervals.variant_lifecycle(hist)) == {
        (ONE, "Red", RUNS[3], RUNS[8], 5, 3, True),
        (ONE, "Blue", RUNS[3], RUNS[5], 2, 2, False),
        (TWO, "Solo", RUNS[7], RUNS[7], 1, 1, False),
        (THREE, "Gap", RUNS[3], RUNS[7], 3, 3, False),
        (FOUR, "NoPrice", RUNS[1], RUNS[5], 3, 3, False),
    }
    assert rows(intervals.missed_runs(hist)) == {(RUNS[2], RUNS[3], 363 * 24.0)}


def test_days_of_cover(spark):
    found = {r.Variant_Title: (r.Variant_Qty, r.avg_daily_sold, r.days_of_cover) for r in reports.days_of_cover(series_history(spark)).collect()}
    assert {title: row[0] for title, row in found.items()} == {"Red": 7, "Blue": -1, "Solo": 6, "Gap": 5, "NoPrice": 4}
    assert {title: row[1] * 28 for title, row in found.items()} == pytest.approx(
        {"Red": 5, "Blue": 5, "Solo": 0, "Gap": 5, "NoPrice": 2}
    )
    assert found["Blue"][2] is None and found["Solo"][2] is None
    assert [found[t][2] for t in ("Red", "Gap", "NoPrice")] == pytest.approx([39.2, 28, 56])


def test_product_totals_and_best_sellers(spark):
    report = reports.inventory_changes(series_history(spark))
    totals = {r[0]: tuple(r)[1:] for r in reports.product_sales_rollup(report).collect()}
    assert totals[ONE] == ("item-10000001", 2, 17, 9, 6, Decimal(355), Decimal(175), Decimal(-11))
    assert totals[FOUR] == ("item-10000004", 1, 5, 0, 4, None, None, Decimal(0))
    top = reports.top_selling_variants(report, n=2)
    assert rows(top) == {(1, ONE, "Red", "10000001_Red", 12, Decimal(300)), (2, ONE, "Blue", "10000001_Blue", 5, Decimal(55))}


def test_a_variant_counts_once_in_each_of_its_tags(spark):
    first, second = {"Tags_List": ["new", "sale", "new"]}, {"Tags_List": ["sale"]}
    hist = history(
        spark,
        (1, "A", "2025-06-01 09:00", 10, "2.00", first), (1, "A", "2025-06-02 09:00", 7, "2.00", first),
        (2, "B", "2025-06-01 09:00", 4, "5.00", second), (2, "B", "2025-06-02 09:00", 3, "5.00", second),
    )
    assert rows(reports.tag_sales(hist)) == {("new", 1, 3, Decimal(6)), ("sale", 2, 4, Decimal(11))}


def test_run_quality_and_repeated_listings(spark):
    hist = series_history(spark, [*SERIES_ROWS, SERIES_ROWS[0]])
    found = {r[0]: tuple(r)[1:] for r in quality.snapshot_quality_report(hist).collect()}
    assert found[RUNS[3]] == (7, 2, 0, 3, 2, 1)
    assert found[RUNS[5]] == (4, 0, 1, 4, 0, 0)
    assert rows(quality.duplicate_listings(series_history(spark))) == {(RUNS[3], ONE, 2, 3)}


def test_contradicting_rows_are_reported(spark):
    day = "2025-06-01 09:00"
    hist = history(
        spark,
        (1, "A", day, 0, "0.50", {"Product_Handle": "a", "Variant_Available": True}),
        (1, "B", day, 5, "100.00", {"Product_Handle": "b"}),
        (2, "C", day, -2, "100.01", {"Product_Handle": "b", "Variant_Available": True}),
        (2, "D", day, 5, None, {"Product_Handle": None}),
    )
    assert rows(quality.id_handle_conflicts(hist)) == {("id", "1", 2), ("handle", "b", 2)}
    assert {r.Variant_Title for r in quality.price_range_mismatch(hist).collect()} == {"A", "C"}
    assert rows(intervals.stock_exceptions(hist)) == {
        (1, "A", "available_without_stock", ts(day), 0),
        (2, "C", "available_without_stock", ts(day), -2),
        (2, "C", "negative_stock", ts(day), -2),
    }


def test_renamed_variants_lead_to_their_first_title(spark):
    days = [f"2025-06-0{n} 09:00" for n in (1, 2, 3)]
    # Y and Z both start when X ends, so neither is taken for its new name.
    named = [(1, "A", 0), (1, "B", 1), (1, "C", 2), (2, "X", 0), (2, "Y", 1), (2, "Z", 1)]
    hist = history(spark, *((pid, title, days[n], 5, "1.00", {}) for pid, title, n in named))
    assert rows(intervals.variant_rename_links(hist)) == {
        (1, "A", "A", 1), (1, "B", "A", 2), (1, "C", "A", 3), (2, "X", "X", 1), (2, "Y", "Y", 1), (2, "Z", "Z", 1)
    }


def test_repair_moves_whole_snapshots(spark, sf001):
    plan = quality.repaired_history(read_history(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(Snapshot_Timestamp") == 1 and plan.count("Exchange") == 1
