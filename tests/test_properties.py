"""Random small histories against a plain-Python computation of the same rules."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from fixtures import history_row
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwatch.operators import reports
from shelfwatch.schemas import HISTORY_SCHEMA

STAMPS = [dt.datetime(2025, 6, 28, 9) + dt.timedelta(hours=12 * i + (i % 3)) for i in range(8)]

row = st.tuples(
    st.sampled_from([10000001, 10000002, None]),
    st.sampled_from(["Red", "Red ", "red", "", None]),
    st.sampled_from(range(len(STAMPS))),
    st.one_of(st.none(), st.integers(-5, 40)),
    st.one_of(st.none(), st.sampled_from(["1.005", "2.50", "10.00", "0"])),
)


def brute_inventory(rows):
    """rows: (row_seq, pid, title, stamp, qty, price)."""
    cells = defaultdict(list)
    for seq, pid, title, stamp, qty, price in rows:
        if pid is None or title is None or title == "":
            continue
        cells[(pid, title, stamp)].append((seq, qty, price))
    series = defaultdict(list)
    for (pid, title, stamp), items in cells.items():
        qty = sum(q for _, q, _ in items if q is not None)
        priced = [(s, p) for s, _, p in items if p is not None]
        price = max(priced)[1] if priced else None
        series[(pid, title)].append((stamp, qty, price))
    out = {}
    for key, pts in series.items():
        pts.sort()
        sold = added = 0
        for (_, a, _), (_, b, _) in zip(pts, pts[1:]):
            sold += max(a - b, 0)
            added += max(b - a, 0)
        prices = [p for _, _, p in pts if p is not None]
        price = Decimal(prices[-1]).quantize(Decimal("0.01"), ROUND_HALF_EVEN) if prices else None
        qty = pts[-1][1]
        revenue = None if price is None else sold * price
        value = (qty * price if price is not None else None) if qty > 0 else Decimal(0)
        liability = (qty * price if price is not None else None) if qty < 0 else Decimal(0)
        out[key] = (sold, added, price, qty, revenue, value, liability)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30), st.randoms())
def test_inventory_report_matches_brute_force(spark, rows, rnd):
    numbered = [(i + 1, pid, title, STAMPS[s].strftime("%Y-%m-%d %H:%M"), q, p) for i, (pid, title, s, q, p) in enumerate(rows)]
    shuffled = list(numbered)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame([history_row(*r) for r in shuffled], HISTORY_SCHEMA).repartition(3)
    got = {
        (r.Product_ID, r.Variant_Title): (
            r.Total_Sales, r.Total_Added, r.Variant_Price, r.Variant_Qty, r.Revenue, r.Inventory_Value, r.Refund_Liability,
        )
        for r in reports.inventory_changes(df).collect()
    }
    want = brute_inventory([(seq, pid, t, dt.datetime.strptime(s, "%Y-%m-%d %H:%M"), q, p) for seq, pid, t, s, q, p in numbered])
    assert got == want


def brute_periods(rows):
    cells = defaultdict(list)
    for seq, pid, title, stamp, qty, price in rows:
        if pid is None or title is None or title == "":
            continue
        cells[(pid, title, stamp)].append(qty)
    days = defaultdict(dict)
    for (pid, title, stamp), qs in sorted(cells.items(), key=lambda kv: kv[0][2]):
        days[(pid, title)][stamp.date()] = sum(q for q in qs if q is not None)
    out = defaultdict(int)
    for key, by_day in days.items():
        prev = None
        for d in sorted(by_day):
            q = by_day[d]
            sold = 0 if prev is None else max(prev - q, 0)
            out[(key, "Weekday", d.strftime("%A"))] += sold
            out[(key, "Month", d.strftime("%B"))] += sold
            prev = q
    return dict(out)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_period_report_matches_brute_force(spark, rows):
    numbered = [(i + 1, pid, title, STAMPS[s].strftime("%Y-%m-%d %H:%M"), q, p) for i, (pid, title, s, q, p) in enumerate(rows)]
    df = spark.createDataFrame([history_row(*r) for r in numbered], HISTORY_SCHEMA)
    got = {
        ((r.Product_ID, r.Variant_Title), r.Type, r.Time_Dimension): r.qty_sold_total
        for r in reports.sales_by_period(df).collect()
    }
    want = brute_periods([(seq, pid, t, dt.datetime.strptime(s, "%Y-%m-%d %H:%M"), q, p) for seq, pid, t, s, q, p in numbered])
    assert got == want
