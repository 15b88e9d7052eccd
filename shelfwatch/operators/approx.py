"""Cheap monitoring aggregates built on Spark's sketches.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both merge partial sketches map-side, so a group of
any size costs one small buffer per task and never a list of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import series
from shelfwatch.schemas import KEY, STAMP


def approx_distinct_variants_daily(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct variants and products per calendar day (1% standard error)."""
    rows = history.where(
        F.col("Product_ID").isNotNull() & F.col("Variant_Title").isNotNull() & (F.col("Variant_Title") != "")
        & F.col(STAMP).isNotNull()
    )
    return rows.groupBy(F.to_date(STAMP).alias("snapshot_date")).agg(
        F.approx_count_distinct(F.struct(*KEY), rsd).alias("approx_variants"),
        F.approx_count_distinct("Product_ID", rsd).alias("approx_products"),
    )


def approx_price_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of variant prices per run.

    With ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    priced = history.where(F.col("Variant_Price").isNotNull() & F.col(STAMP).isNotNull())
    q = F.percentile_approx("Variant_Price", [0.5, 0.9], accuracy)
    return (
        priced.groupBy(STAMP)
        .agg(F.count(F.lit(1)).alias("n_priced"), q.alias("q"))
        .select(
            STAMP,
            "n_priced",
            F.col("q")[0].cast("decimal(18,4)").alias("p50"),
            F.col("q")[1].cast("decimal(18,4)").alias("p90"),
        )
    )


def top_products(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units sold.

    Units sold per product come from one partially aggregated pass over the
    stock movements; the grand total is a scalar subquery over that small
    per-product table.  The totals are exact, which is within any tolerance.
    """
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    moves = series.stock_movements(collapsed)
    per_product = moves.groupBy("Product_ID").agg(F.sum("units_sold").cast("long").alias("approx_units"))
    total = per_product.agg(F.sum("approx_units")).scalar()
    return per_product.where((F.col("approx_units") > 0) & (F.col("approx_units") >= F.lit(share) * total))
