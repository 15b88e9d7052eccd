"""Sketch-based monitors stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from shelfwatch.operators import approx, series
from shelfwatch.sources.tables import read_history


def test_distinct_counts_within_five_percent(spark, sf001):
    hist = read_history(spark, sf001)
    got = {r.snapshot_date: r for r in approx.approx_distinct_variants_daily(hist).collect()}
    keyed = hist.where("Product_ID is not null and Variant_Title is not null and Variant_Title != ''")
    exact = keyed.groupBy(F.to_date("Snapshot_Timestamp").alias("d")).agg(
        F.count_distinct("Product_ID", "Variant_Title").alias("v"), F.count_distinct("Product_ID").alias("p")
    ).collect()
    assert len(exact) == len(got)
    for e in exact:
        g = got[e.d]
        assert abs(g.approx_variants - e.v) <= 0.05 * e.v
        assert abs(g.approx_products - e.p) <= 0.05 * e.p


def test_quantile_ranks_within_one_percent(spark, sf001):
    hist = read_history(spark, sf001)
    got = {r.Snapshot_Timestamp: r for r in approx.approx_price_quantiles(hist).collect()}
    prices = {}
    for r in hist.where("Variant_Price is not null").select("Snapshot_Timestamp", "Variant_Price").collect():
        prices.setdefault(r.Snapshot_Timestamp, []).append(r.Variant_Price)
    assert set(prices) == set(got)
    for stamp, values in prices.items():
        values.sort()
        n = len(values)
        g = got[stamp]
        assert g.n_priced == n
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1


def test_top_products(spark, sf001):
    hist = read_history(spark, sf001)
    got = {r.Product_ID: r.approx_units for r in approx.top_products(hist).collect()}
    moves = series.stock_movements(series.by_variant(series.collapse_snapshot(hist, attributes=())))
    exact = {r.Product_ID: r.u for r in moves.groupBy("Product_ID").agg(F.sum("units_sold").alias("u")).collect()}
    total = sum(exact.values())
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert pid in got
        if units < 0.009 * total:
            assert pid not in got
    for pid, units in got.items():
        assert abs(units - exact[pid]) <= 0.001 * total
