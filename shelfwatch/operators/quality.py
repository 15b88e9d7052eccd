"""Data-quality checks over the stacked history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import units_added, units_sold
from shelfwatch.operators import series
from shelfwatch.schemas import KEY, ORDER, STAMP


def _key_complete() -> F.Column:
    return F.col("Product_ID").isNotNull() & F.col("Variant_Title").isNotNull() & (F.col("Variant_Title") != "")


def snapshot_quality_report(history: DataFrame) -> DataFrame:
    """Per run: rows, null keys, unreadable quantities, repeated listings and copies.

    A row has a null key if its id is null or its title null or empty.
    ``n_variants`` counts the distinct variants of all other rows and
    ``n_repeat_key`` those rows minus that.
    Rows of one run that share ``row_seq`` are exact copies, so counting
    distinct ``row_seq`` per run gives the distinct rows without shuffling
    whole rows.
    """
    complete = _key_complete()
    return history.groupBy(STAMP).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~complete, F.lit(1))).alias("n_null_key"),
        F.count(F.when(F.col("Variant_Qty").isNull(), F.lit(1))).alias("n_null_qty"),
        F.count_distinct(F.when(complete, F.struct(*KEY))).alias("n_variants"),
        F.count(F.when(complete, F.lit(1))).alias("key_rows"),
        F.count_distinct(ORDER).alias("distinct_rows"),
    ).select(
        STAMP,
        "n_rows",
        "n_null_key",
        "n_null_qty",
        "n_variants",
        (F.col("key_rows") - F.col("n_variants")).alias("n_repeat_key"),
        (F.col("n_rows") - F.col("distinct_rows")).alias("n_exact_duplicates"),
    )


def repaired_history(history: DataFrame) -> DataFrame:
    """One of each row that was loaded several times, with how often it was (``copies``).

    Rows of a stamp with equal ``row_seq`` are copies of one loaded row.  Other
    equal rows are separate listings and stay.  The rows of a snapshot move
    together, in the order of its file, which keeps the shuffle small.
    """
    place = (STAMP, ORDER)
    others = F.struct(*(c for c in history.columns if c not in (*place, "copies")))
    loaded = series.spread(history, STAMP).groupBy(*place).agg(F.any_value(others).alias("row"), F.count(F.lit(1)).alias("copies"))
    return loaded.select("row.*", *place, "copies")


def distorted_variants(repaired: DataFrame) -> DataFrame:
    """Variants whose sales, restocks or latest stock change when copies count once.

    Both series of a variant are collapsed and differenced in the same pass.
    """
    qty = F.coalesce(F.sum("Variant_Qty"), F.lit(0)).cast("long")
    as_stored = F.coalesce(F.sum(F.col("Variant_Qty") * F.col("copies")), F.lit(0)).cast("long")
    listed = series.spread(series.key_complete(repaired), "Product_ID", STAMP)
    collapsed = listed.groupBy(*KEY, STAMP).agg(as_stored.alias("old"), qty.alias("new"))
    by_stamp = series.variant_window()
    moves = series.by_variant(collapsed).select(
        *KEY, STAMP, "old", "new", *((F.col(c) - F.lag(c).over(by_stamp)).alias(f"{c}_change") for c in ("old", "new"))
    )
    totals = moves.groupBy(*KEY).agg(
        *(
            total
            for c in ("old", "new")
            for total in (
                F.sum(units_sold(f"{c}_change")).cast("long").alias(f"{c}_sales"),
                F.sum(units_added(f"{c}_change")).cast("long").alias(f"{c}_added"),
                F.max_by(c, STAMP).alias(f"{c}_qty"),
            )
        )
    )
    measures = ("sales", "added", "qty")
    return totals.select(*KEY, *(f"{c}_{m}" for m in measures for c in ("old", "new"))).where(
        " or ".join(f"old_{m} != new_{m}" for m in measures)
    )


def duplicate_listings(history: DataFrame) -> DataFrame:
    """Products whose variants appear more than once in the same run."""
    rows = series.spread(history.where(_key_complete()), STAMP, "Product_ID")
    per_title = rows.groupBy(STAMP, *KEY).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_title.groupBy(STAMP, "Product_ID")
        .agg(F.max("n").alias("copies"), F.sum("n").cast("long").alias("n_rows"))
        .where(F.col("copies") > 1)
    )


def id_handle_conflicts(history: DataFrame) -> DataFrame:
    """Ids seen with several handles, and handles seen with several ids."""
    rows = history.where(F.col("Product_ID").isNotNull()).select("Product_ID", "Product_Handle")
    pairs = rows.distinct()
    ids = (
        pairs.where(F.col("Product_Handle").isNotNull())
        .groupBy("Product_ID")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_distinct") > 1)
        .select(F.lit("id").alias("kind"), F.col("Product_ID").cast("string").alias("value"), "n_distinct")
    )
    handles = (
        pairs.where(F.col("Product_Handle").isNotNull())
        .groupBy("Product_Handle")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_distinct") > 1)
        .select(F.lit("handle").alias("kind"), F.col("Product_Handle").alias("value"), "n_distinct")
    )
    return ids.unionByName(handles)


def price_range_mismatch(history: DataFrame) -> DataFrame:
    """Rows whose variant price lies outside the product's stated range."""
    p = F.col("Variant_Price")
    return history.where(
        p.isNotNull()
        & F.col("Price_Min").isNotNull()
        & F.col("Price_Max").isNotNull()
        & ((p < F.col("Price_Min")) | (p > F.col("Price_Max")))
    ).select(STAMP, ORDER, "Product_ID", "Variant_Title", "Variant_Price", "Price_Min", "Price_Max")


def shared_stock_groups(history: DataFrame) -> DataFrame:
    """Products whose variant quantities match at every run (likely one stock listed twice).

    Each product's series is summarised as: per run, the sorted multiset of its
    variants' quantities; the runs are combined with an order-independent XOR
    of their hashes.  Products with the same summary and a series that
    changes at least once form a group.  Returns one row per product with its
    group's signature and size, so no group is gathered in one place.
    """
    from shelfwatch.operators import series

    collapsed = series.collapse_snapshot(history, attributes=())
    per_run = collapsed.groupBy("Product_ID", STAMP).agg(
        F.array_sort(F.collect_list("Variant_Qty")).alias("qtys")
    )
    per_product = per_run.groupBy("Product_ID").agg(
        F.bit_xor(F.xxhash64(STAMP, "qtys")).alias("signature"),
        F.count(F.lit(1)).alias("n_runs"),
        F.min(STAMP).alias("first_stamp"),
        F.max(STAMP).alias("last_stamp"),
        F.count_distinct(F.xxhash64("qtys")).alias("n_states"),
    )
    changing = per_product.where("n_states > 1").drop("n_states")
    groups = changing.groupBy("signature").agg(F.count("*").alias("n_products")).where("n_products > 1")
    return changing.join(groups, "signature").select(
        "signature", "n_products", "Product_ID", "n_runs", "first_stamp", "last_stamp"
    )
